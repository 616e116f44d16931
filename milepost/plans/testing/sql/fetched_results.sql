-- uses: run_records, content_records
SELECT r.fetch_date, r.project_id, custom_id, testrun_id AS test_run_id, test_suite_name, c.type,
       c.id AS test_run_content_id, test_suite_id, name AS test_run_name, result_text AS execution_result
FROM run_records r JOIN content_records c ON r.fetch_date = c.fetch_date AND r.id IS NOT DISTINCT FROM testrun_id
