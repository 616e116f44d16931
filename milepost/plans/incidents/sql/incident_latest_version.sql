-- uses: incident_versions
SELECT * EXCLUDE (texts, state, row_hash, version, valid_to, old_texts, old_state) FROM incident_versions
WHERE valid_to IS NULL
