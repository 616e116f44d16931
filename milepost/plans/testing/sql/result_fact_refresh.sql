-- uses: fetched_results
SELECT * EXCLUDE (fetch_date) FROM fetched_results WHERE fetch_date = (SELECT max(fetch_date) FROM api_responses)
