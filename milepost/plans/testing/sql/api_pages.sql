-- uses: api_call_outcomes, api_documents
SELECT {fetch_date: c.fetch_date, project_id: c.project_id, endpoint: c.endpoint, parent_id: c.parent_id} AS list_key,
       dense_rank() OVER (ORDER BY c.fetch_date, c.project_id, c.endpoint, c.parent_id) AS list_no, c.page,
       CASE WHEN json_type(document, '$.result') = 'ARRAY' THEN json_extract(document, '$.result[*]')
            WHEN json_type(document, '$.result.' || c.endpoint) = 'ARRAY'
                THEN json_extract(json_extract(document, '$.result.' || c.endpoint), '$[*]')
            WHEN json_type(document, '$.result') = 'OBJECT' THEN [] END AS items
FROM api_call_outcomes c LEFT JOIN api_documents USING (response_id)
WHERE c.endpoint IN ('testruns', 'contents', 'testcases')
