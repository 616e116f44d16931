-- uses: api_record_values, run_records
SELECT fetch_date, project_id, parent_id AS testrun_id, numbers['id'] AS id, texts['name'] AS name,
       texts['type'] AS type,
       numbers['testSuiteId'] AS test_suite_id, texts['testSuiteName'] AS test_suite_name,
       texts['executedBy'] AS executed_by, numbers['executedByUserId'] AS executed_by_user_id,
       texts['executionDate'] AS execution_date, numbers['result'] AS result, texts['resultText'] AS result_text,
       texts['preConditions'] AS pre_conditions, nested['testCase'] AS test_case, nested['links'] AS links
FROM api_record_values v
SEMI JOIN run_records r ON r.fetch_date = v.fetch_date AND r.project_id = v.project_id
    AND r.id IS NOT DISTINCT FROM parent_id
WHERE endpoint = 'contents'
