-- uses: delivery_report_refresh, kpi_thresholds_current
SELECT project_id, project_region, net_value, project_status, gld_status, row_number() OVER ranking AS value_rank,
       (sum(net_value) OVER ranking)::DECIMAL(20, 0) AS cumulative_value
FROM delivery_report_refresh
WHERE net_value >= (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'high_value_projects_dasb')
WINDOW ranking AS (PARTITION BY project_region ORDER BY net_value DESC, project_id)
