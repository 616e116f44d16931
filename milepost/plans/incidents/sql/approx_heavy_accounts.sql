SELECT company, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM incident_history
WHERE company IS NOT NULL
GROUP BY company
QUALIFY row_estimate * 500 >= total_rows
