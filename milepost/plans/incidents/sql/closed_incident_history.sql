-- uses: incident_states, agreeing_incidents
WITH source AS (
    SELECT DISTINCT incident_number, state FROM incident_states SEMI JOIN agreeing_incidents USING (incident_number)
    WHERE in_source
)
SELECT h.* EXCLUDE (in_source, texts, state, row_hash)
           REPLACE (if(h.is_current AND h.state::JSON != s.state::JSON, false, h.is_current) AS is_current)
FROM incident_states h LEFT JOIN source s ON h.incident_number = s.incident_number
WHERE NOT in_source
