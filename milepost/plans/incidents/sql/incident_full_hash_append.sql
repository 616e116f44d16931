-- uses: incident_states, incident_versions
SELECT s.* EXCLUDE (is_current, in_source, texts, state, row_hash) REPLACE (DATE '2025-07-01' AS load_date),
       md5(array_to_string([coalesce(length(text) || ':' || text, 'null') FOR text IN s.texts], '||')) AS row_hash,
       if(v.texts IS NULL, 'new', 'changed') AS change_type
FROM incident_states s LEFT JOIN incident_versions v ON s.incident_number = v.incident_number AND v.valid_to IS NULL
WHERE in_source AND s.texts IS DISTINCT FROM v.texts
