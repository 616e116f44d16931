SELECT date_trunc('hour', opened_on_timestamp) AS hour_start, priority,
       count(DISTINCT incident_number) AS incident_count
FROM incidents
WHERE incident_number IS NOT NULL AND opened_on_timestamp IS NOT NULL
GROUP BY ALL
