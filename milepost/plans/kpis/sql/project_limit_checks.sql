-- uses: delivery_report_refresh, go_live_tickets, hypercare_incidents, kpi_thresholds_current
WITH measured AS (
    SELECT project_id, 'high_value_projects_dasb' AS kpi, net_value::BIGINT AS value FROM delivery_report_refresh
    UNION ALL SELECT project_id, 'uat_at_risk', uat_risk FROM delivery_report_refresh
              WHERE project_is_active AND uat_status = 'Not Started'
    UNION ALL SELECT project_id, 'gld_ticket_threshold_p1', p1_count FROM go_live_tickets
    UNION ALL SELECT project_id, 'gld_ticket_threshold_p2', p2_count FROM go_live_tickets
    UNION ALL SELECT project_id, 'hypercare_incident_p1', p1_count FROM hypercare_incidents
    UNION ALL SELECT project_id, 'hypercare_incident_p2', p2_count FROM hypercare_incidents
)
SELECT project_id, kpi, project_region, value, threshold,
       CASE kpi WHEN 'high_value_projects_dasb' THEN value >= threshold
                WHEN 'uat_at_risk' THEN value < threshold
                ELSE value > threshold END AS beyond
FROM measured JOIN delivery_report_refresh USING (project_id) LEFT JOIN kpi_thresholds_current USING (kpi)
WHERE value IS NOT NULL
