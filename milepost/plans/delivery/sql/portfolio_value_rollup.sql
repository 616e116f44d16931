-- uses: delivery_report_refresh
SELECT (3 - grouping(project_region) - grouping(project_country) - grouping(domain))::INT AS level,
       project_region, project_country, domain, count(*) AS project_count,
       sum(net_value)::DECIMAL(20, 0) AS net_value, sum(project_planned_hours)::DECIMAL(20, 0) AS planned_hours,
       count(*) FILTER (gld_status = 'Delayed') AS delayed_go_lives,
       count(*) FILTER (is_in_hypercare = 'Yes') AS in_hypercare
FROM delivery_report_refresh
GROUP BY ROLLUP (project_region, project_country, domain)
HAVING count(*) > 0
