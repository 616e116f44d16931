-- uses: incident_states, incident_versions
SELECT s.* EXCLUDE (is_current, in_source, texts, state) REPLACE (DATE '2025-07-01' AS load_date),
       if(v.row_hash IS NULL, 'new', 'changed') AS change_type
FROM incident_states s LEFT JOIN incident_versions v ON s.incident_number = v.incident_number AND v.valid_to IS NULL
WHERE in_source AND s.row_hash IS DISTINCT FROM v.row_hash
