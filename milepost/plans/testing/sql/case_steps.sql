-- uses: case_detail_records
WITH cases AS (
    SELECT DISTINCT project_id, testcase_id, json_extract(test_steps, '$[*]') AS steps
    FROM case_detail_records
    WHERE testcase_id IS NOT NULL AND json_type(test_steps) = 'ARRAY'
        AND fetch_date = (SELECT max(fetch_date) FROM api_responses)
)
SELECT project_id, testcase_id, step_no,
       if(json_type(step, '$.action') = 'VARCHAR', step ->> '$.action', NULL) AS action,
       if(json_type(step, '$.expected') = 'VARCHAR', step ->> '$.expected', NULL) AS expected
FROM (SELECT *, generate_subscripts(steps, 1)::INT AS step_no, unnest(steps) AS step FROM cases)
