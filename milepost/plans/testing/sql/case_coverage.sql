-- uses: case_records, content_records
WITH tests AS (
    SELECT *, json_extract(test_case, '$.id')::TEXT AS named, result_text IN ('Passed', 'Failed') AS executed,
           if(regexp_full_match(named, '-?\d+|"\d+"'), try_cast(trim(named, '"') AS BIGINT), NULL) AS testcase_id
    FROM content_records
)
SELECT project_id, testcase_id, count(DISTINCT testrun_id) AS run_count, count(named) AS test_count,
       count(*) FILTER (executed) AS executed_count,
       first(result_text ORDER BY execution_date DESC NULLS LAST, id DESC NULLS LAST, result_text DESC)
           FILTER (executed) AS last_result
FROM (SELECT DISTINCT fetch_date, project_id, id AS testcase_id FROM case_records WHERE id IS NOT NULL)
LEFT JOIN tests USING (fetch_date, project_id, testcase_id)
WHERE fetch_date = (SELECT max(fetch_date) FROM api_responses)
GROUP BY project_id, testcase_id
