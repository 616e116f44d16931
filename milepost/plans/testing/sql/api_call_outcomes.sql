-- uses: api_documents
WITH attempts AS (
    SELECT *, (http_code < 400 AND flag) IS TRUE AS ok,
           row_number() OVER (PARTITION BY fetch_date, project_id, endpoint, parent_id, page ORDER BY attempt,
               response_id) AS n
    FROM api_documents
    WHERE attempt BETWEEN 1 AND 3 AND endpoint != 'project'
)
SELECT fetch_date, project_id, endpoint, parent_id, page, bool_or(ok) AS succeeded,
       arg_min(attempt, n) FILTER (ok) AS attempt, arg_min(response_id, n) FILTER (ok) AS response_id,
       coalesce(min(n) FILTER (ok) - 1, count(*)) AS failed_attempts
FROM attempts
GROUP BY fetch_date, project_id, endpoint, parent_id, page
