-- uses: project_availability, run_records, api_list_status, case_detail_records, api_call_outcomes
WITH due AS (
    SELECT fetch_date, project_id, unnest(['testruns', 'testcases']) AS endpoint, NULL::BIGINT AS parent_id
    FROM project_availability WHERE status = 'found'
    UNION SELECT fetch_date, project_id, 'contents', id FROM run_records WHERE id IS NOT NULL
), owed AS (
    SELECT due.*, coalesce(stop_page, 1) AS page, coalesce(stop_reason, 'missing') AS cause
    FROM due LEFT JOIN api_list_status s ON s.fetch_date = due.fetch_date AND s.project_id = due.project_id
        AND s.endpoint = due.endpoint AND s.parent_id IS NOT DISTINCT FROM due.parent_id
    WHERE cause IN ('failed', 'missing')
    UNION
    SELECT fetch_date, project_id, 'project', NULL, 1, if(response_id IS NULL, 'missing', 'failed')
    FROM project_availability LEFT JOIN (SELECT * FROM api_responses
    WHERE endpoint = 'project') USING (fetch_date, project_id)
    WHERE status = 'error'
    UNION
    SELECT d.fetch_date, d.project_id, 'testcase_detail', testcase_id, 1, if(o.page IS NULL, 'missing', 'failed')
    FROM case_detail_records d LEFT JOIN api_call_outcomes o ON o.endpoint = 'testcase_detail' AND o.page = 1
        AND o.fetch_date = d.fetch_date AND o.project_id = d.project_id AND o.parent_id = testcase_id
    WHERE fetch_failed AND testcase_id IS NOT NULL
)
SELECT * EXCLUDE (fetch_date) FROM owed WHERE fetch_date = (SELECT max(fetch_date) FROM api_responses)
