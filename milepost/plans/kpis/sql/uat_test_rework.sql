-- uses: result_history_upsert, kpi_thresholds_current
WITH tests AS (
    SELECT any_value(project_id) FILTER (is_current) AS project_id,
           string_agg(execution_result, ' ' ORDER BY load_date)
               FILTER (execution_result IN ('Passed', 'Failed')) AS course
    FROM result_history_upsert WHERE test_run_content_id IS NOT NULL GROUP BY test_run_content_id
), counts AS (
    SELECT project_id, count(*) AS test_count, count(course) AS executed_count,
           count(*) FILTER (course LIKE '%Failed%Passed%') AS reworked_count,
           count(*) FILTER (course LIKE '%Passed%Failed%') AS regressed_count,
           100 * reworked_count / nullif(executed_count, 0) AS rework_pct
    FROM tests GROUP BY project_id
)
SELECT *, rework_pct <= (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'uat_rework') AS within_threshold
FROM counts
