-- uses: incident_states, agreeing_incidents
WITH source AS (
    SELECT DISTINCT incident_number, texts
    FROM incident_states SEMI JOIN agreeing_incidents USING (incident_number) WHERE in_source
), closed AS (
    SELECT h.* EXCLUDE (in_source, texts, state, row_hash)
               REPLACE (if(h.is_current AND h.texts::JSON != s.texts::JSON, false, h.is_current) AS is_current)
    FROM incident_states h LEFT JOIN source s ON h.incident_number = s.incident_number
    WHERE NOT in_source
)
SELECT * FROM closed
UNION ALL
SELECT * EXCLUDE (copies), true, DATE '2025-07-01'
FROM agreeing_incidents ANTI JOIN (SELECT * FROM closed WHERE is_current) USING (incident_number)
