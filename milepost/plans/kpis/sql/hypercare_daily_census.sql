-- uses: project_labels, kpi_thresholds_current
WITH days AS (
    SELECT project_region, actual_gld_date::DATE AS live, actual_tts_date::DATE AS handed,
           (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'tts_lead_time') AS allowed,
           unnest(generate_series(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS day
    FROM projects JOIN project_labels USING (project_id)
)
SELECT day, project_region, count(*) FILTER (present) AS in_hypercare,
       if(allowed IS NULL, NULL, count(*) FILTER (present AND day - live > allowed)) AS extended_count
FROM (SELECT *, live < day AND (handed IS NULL OR handed > day) AS present FROM days)
GROUP BY day, project_region, allowed
