-- uses: incident_versions
SELECT incident_number, load_date AS changed_on,
       ['close_notes', 'priority', 'contact_type', 'opened_on_timestamp', 'resolved_on_timestamp', 'company',
           'is_active'][i] AS field,
       old_texts[i] AS old_value, texts[i] AS new_value
FROM (SELECT *, unnest(range(1, 8)) AS i FROM incident_versions WHERE version > 1)
WHERE state[i] IS DISTINCT FROM old_state[i]
