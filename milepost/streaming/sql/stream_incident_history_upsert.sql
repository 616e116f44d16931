-- uses: incident_history_upsert
SELECT * FROM incident_history_upsert
