-- uses: case_records, api_record_values, api_call_outcomes
SELECT c.fetch_date, c.project_id, c.id AS testcase_id, numbers['id'] AS id, numbers['customId'] AS custom_id,
       texts['name'] AS name, texts['type'] AS type, texts['createdBy'] AS created_by,
       numbers['createdByUserId'] AS created_by_user_id, flags['archived'] AS archived,
       texts['createdDate'] AS created_date, texts['changedDate'] AS changed_date,
       texts['preConditions'] AS pre_conditions, texts['description'] AS description,
       texts['expectedResult'] AS expected_result, nested['testSteps'] AS test_steps,
       numbers['testSuiteId'] AS test_suite_id, texts['testSuiteName'] AS test_suite_name,
       texts['priority'] AS priority, texts['status'] AS status, nested['links'] AS links, nested['tags'] AS tags,
       v.endpoint IS NULL AS fetch_failed,
       CASE WHEN o.endpoint IS NULL THEN 'The detail was never requested'
            WHEN fetch_failed THEN 'No attempt returned a usable detail' END AS fetch_error
FROM case_records c
LEFT JOIN api_call_outcomes o ON o.endpoint = 'testcase_detail' AND o.page = 1
    AND o.fetch_date = c.fetch_date AND o.project_id = c.project_id AND o.parent_id IS NOT DISTINCT FROM c.id
LEFT JOIN api_record_values v ON v.endpoint = 'testcase_detail'
    AND v.fetch_date = c.fetch_date AND v.project_id = c.project_id AND v.parent_id IS NOT DISTINCT FROM c.id
