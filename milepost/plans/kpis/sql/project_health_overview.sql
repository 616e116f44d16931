-- uses: delivery_report_refresh, uat_test_progress, go_live_tickets, hypercare_incidents
SELECT project_id, project_region, net_value, gld_status, is_in_hypercare, pass_pct,
       successful AS go_live_successful, breached AS hypercare_breached,
       len([1 FOR warning IN [sow_status != 'On Target', gld_status = 'Delayed', NOT pass_met, NOT successful, breached]
            IF warning])::INT AS warning_count
FROM delivery_report_refresh
LEFT JOIN uat_test_progress USING (project_id)
LEFT JOIN go_live_tickets USING (project_id)
LEFT JOIN hypercare_incidents USING (project_id)
