-- uses: incident_states, incident_versions
SELECT incident_number, s.state IS DISTINCT FROM v.state AS sentinel_changed,
       s.texts IS DISTINCT FROM v.texts AS strict_changed, s.row_hash != v.row_hash AS hash_changed
FROM incident_states s JOIN incident_versions v USING (incident_number)
WHERE in_source AND valid_to IS NULL AND (sentinel_changed != strict_changed OR hash_changed != strict_changed)
