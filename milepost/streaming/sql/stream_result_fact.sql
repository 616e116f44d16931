-- uses: fetched_results
SELECT * FROM fetched_results
