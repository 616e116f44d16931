-- uses: problem_aging, incident_clean_records
SELECT problem_number, count(incident_number) AS incident_count, count(*) FILTER (i.priority = 'P1') AS p1_count,
       first(incident_number ORDER BY i.opened_on_timestamp DESC, incident_number DESC) AS last_incident_number
FROM problem_aging p
LEFT JOIN incident_clean_records i
  ON company = company_id
 AND i.opened_on_timestamp BETWEEN p.opened_on_timestamp - INTERVAL 168 HOUR AND p.opened_on_timestamp
GROUP BY problem_number
