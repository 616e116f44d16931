-- uses: project_accounts
SELECT incident_number, company, priority, opened_on_timestamp, count(DISTINCT project_id) AS project_count,
       first(project_id ORDER BY actual_gld_date::DATE DESC, project_id) AS project_id
FROM incidents JOIN project_accounts USING (company) JOIN projects USING (project_id)
WHERE incident_number IS NOT NULL AND priority IN ('P1', 'P2') AND opened_on_timestamp::DATE > actual_gld_date::DATE
  AND (actual_tts_date IS NULL OR opened_on_timestamp::DATE < actual_tts_date::DATE)
GROUP BY incident_number, company, priority, opened_on_timestamp
