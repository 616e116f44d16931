-- uses: incident_clean_records
SELECT *, (epoch_us(resolved_on_timestamp) - epoch_us(opened_on_timestamp)) / 3600000000 AS hours
FROM incident_clean_records
WHERE resolved_on_timestamp >= opened_on_timestamp
