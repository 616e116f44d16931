-- uses: fetched_results
WITH accepted AS (
    SELECT *, ([coalesce(n, -1) FOR n IN [project_id, custom_id, test_run_id, test_suite_id]],
               [coalesce(t, '') FOR t IN [test_suite_name, type, test_run_name, execution_result]]) AS state
    FROM (SELECT DISTINCT * FROM fetched_results WHERE test_run_content_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY fetch_date, test_run_content_id) = 1
), versions AS (
    SELECT * FROM accepted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY test_run_content_id ORDER BY fetch_date)
)
SELECT * EXCLUDE (fetch_date, state),
       fetch_date = max(fetch_date) OVER (PARTITION BY test_run_content_id) AS is_current,
       fetch_date AS load_date
FROM versions
UNION ALL
SELECT * EXCLUDE (fetch_date), true, fetch_date FROM fetched_results WHERE test_run_content_id IS NULL
