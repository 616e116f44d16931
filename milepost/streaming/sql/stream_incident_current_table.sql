-- uses: incident_latest_version
SELECT *
FROM incident_latest_version
JOIN (SELECT incident_number, min(load_date) AS first_load_date FROM incident_history GROUP BY ALL)
USING (incident_number)
