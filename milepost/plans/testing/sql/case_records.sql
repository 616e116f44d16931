-- uses: api_record_values, project_availability
SELECT fetch_date, project_id, numbers['id'] AS id, numbers['customId'] AS custom_id, texts['name'] AS name,
       texts['type'] AS type,
       texts['createdBy'] AS created_by, numbers['createdByUserId'] AS created_by_user_id,
       flags['archived'] AS archived,
       texts['createdDate'] AS created_date, texts['changedDate'] AS changed_date,
       numbers['testSuiteId'] AS test_suite_id, texts['testSuiteName'] AS test_suite_name
FROM api_record_values JOIN project_availability USING (fetch_date, project_id)
WHERE endpoint = 'testcases' AND status = 'found'
