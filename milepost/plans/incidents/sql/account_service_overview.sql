-- uses: incident_clean_records, problem_aging, project_accounts
SELECT system_id,
       (SELECT account_name FROM customer_accounts c WHERE c.system_id = a.system_id AND account_name IS NOT NULL
        GROUP BY account_name ORDER BY count(*) DESC, account_name LIMIT 1) AS account_name,
       (SELECT count(*) FROM incident_clean_records WHERE company = system_id) AS incident_count,
       (SELECT count(*) FROM incident_clean_records WHERE company = system_id AND is_active) AS active_incidents,
       (SELECT max(opened_on_timestamp) FROM incident_clean_records WHERE company = system_id) AS last_incident_at,
       (SELECT count(*) FROM problem_aging WHERE company_id = system_id AND state = 'open') AS open_problems,
       (SELECT count(*) FROM project_accounts JOIN projects USING (project_id)
        WHERE company = system_id) AS mapped_projects
FROM (SELECT DISTINCT system_id FROM customer_accounts WHERE system_id IS NOT NULL) a
