-- uses: api_documents, projects_to_fetch
WITH checks AS (
    SELECT * FROM api_documents WHERE endpoint = 'project'
    QUALIFY row_number() OVER (PARTITION BY fetch_date, project_id ORDER BY attempt, response_id) = 1
), judged AS (
    SELECT fetch_date, project_id, http_code = 200 AND document IS NOT NULL AND flag IS NOT FALSE AS found,
           CASE WHEN response_id IS NULL THEN 'Not checked'
                WHEN found THEN NULL
                WHEN http_code = 200 AND document IS NOT NULL THEN 'API returned isSuccess=false: '
                    || if(json_type(document, '$.message') = 'VARCHAR', document ->> '$.message', 'unknown')
                WHEN http_code = 200 THEN 'Invalid JSON'
                WHEN http_code = 404 THEN 'Project not found (404)'
                WHEN http_code = 401 THEN concat('No access or project does not exist (401): ',
                    if(json_type(document, '$.exception.message') = 'VARCHAR', document ->> '$.exception.message',
                        left(body, 200)))
                WHEN http_code = 403 THEN 'Access denied (403) — PAT lacks permission for this project'
                WHEN http_code IS NOT NULL THEN 'Unexpected HTTP ' || http_code
                ELSE error END AS reason
    FROM (SELECT unnest((SELECT list(DISTINCT fetch_date) FROM api_responses)) AS fetch_date, project_id
    FROM projects_to_fetch)
    LEFT JOIN checks USING (fetch_date, project_id)
)
SELECT fetch_date, project_id,
       CASE WHEN found THEN 'found' WHEN reason LIKE '%404%' OR reason ILIKE '%not found%' THEN 'missing'
            ELSE 'error' END AS status,
       reason
FROM judged
