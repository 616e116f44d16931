-- uses: result_fact_refresh, mapping_dimension_load, kpi_thresholds_current
WITH counts AS (
    SELECT p.project_id, count(*) AS test_count,
           count(*) FILTER (execution_result IN ('Passed', 'Failed')) AS executed_count,
           count(*) FILTER (execution_result = 'Passed') AS passed_count,
           100 * executed_count / test_count AS completion_pct,
           100 * passed_count / nullif(executed_count, 0) AS pass_pct
    FROM projects p
    JOIN (SELECT DISTINCT psa_project_id, test_project_id FROM mapping_dimension_load) ON psa_project_id = p.project_id
    JOIN result_fact_refresh r ON r.project_id = test_project_id
    GROUP BY p.project_id
)
SELECT *, completion_pct >= (SELECT threshold FROM kpi_thresholds_current
WHERE kpi = 'uat_completion') AS completion_met,
       pass_pct >= (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'uat_pass_rate') AS pass_met
FROM counts
