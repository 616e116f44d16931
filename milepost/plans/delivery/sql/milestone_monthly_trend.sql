WITH milestones AS (
    SELECT unnest(['htd', 'pla', 'uat', 'gld', 'tts']) AS milestone,
           unnest([planned_htd_date, planned_pla_date, planned_uat_date, planned_gld_date, planned_tts_date])::DATE
               AS planned,
           unnest([latest_htd_date, latest_pla_date, latest_uat_date, latest_gld_date, latest_tts_date])::DATE
               AS latest,
           unnest([actual_htd_date, actual_pla_date, actual_uat_date, actual_gld_date, actual_tts_date])::DATE AS actual
    FROM projects
)
SELECT milestone, date_trunc('month', planned)::DATE AS planned_month, count(*) AS planned_count,
       count(*) FILTER (done) AS done_count,
       count(*) FILTER (done AND actual <= planned) AS on_time_count,
       count(*) FILTER (NOT done AND planned < DATE '2025-07-01') AS overdue_count,
       avg(actual - planned) FILTER (done) AS mean_slip_days,
       avg(latest - planned) FILTER (NOT done) AS mean_forecast_slip_days
FROM (SELECT *, (actual <= DATE '2025-07-01') IS TRUE AS done FROM milestones WHERE planned IS NOT NULL)
GROUP BY ALL
