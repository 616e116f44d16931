-- uses: incident_versions
SELECT * EXCLUDE (texts, state, row_hash, version, valid_to, old_texts, old_state)
         REPLACE (load_date = max(load_date) OVER (PARTITION BY incident_number) AS is_current)
FROM incident_versions
WHERE state IS DISTINCT FROM old_state
