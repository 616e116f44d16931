-- uses: delivery_report_refresh, kpi_thresholds_current
SELECT * FROM (
    SELECT project_id, project_region, net_value, uat_risk,
           (SELECT threshold::BIGINT FROM kpi_thresholds_current
           WHERE kpi = 'uat_at_risk') - uat_risk AS shortfall_days,
           (project_gld_planned_date - DATE '2025-07-01')::INT AS days_to_go_live
    FROM delivery_report_refresh
    WHERE project_is_active AND uat_status = 'Not Started'
)
WHERE shortfall_days > 0
