-- uses: closed_incident_history, agreeing_incidents
SELECT * FROM closed_incident_history
UNION ALL
SELECT * EXCLUDE (copies), true, DATE '2025-07-01'
FROM agreeing_incidents ANTI JOIN (SELECT * FROM closed_incident_history WHERE is_current) USING (incident_number)
