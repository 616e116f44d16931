-- uses: incident_versions
SELECT * EXCLUDE (is_current, load_date, texts, state, row_hash, valid_to, old_texts, old_state),
       load_date AS valid_from, valid_to
FROM incident_versions
