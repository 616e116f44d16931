WITH days AS (
    SELECT project_id, project_manager_name,
           if(isfinite(planned_hours), planned_hours, 0) / (end_date::DATE - start_date::DATE + 1) AS hours,
           unnest(generate_series(start_date::DATE, end_date::DATE, INTERVAL 1 DAY)) AS day
    FROM projects
    WHERE project_manager_name IS NOT NULL AND start_date::DATE <= end_date::DATE
      AND start_date::DATE NOT IN ('1900-01-01', '2099-12-31') AND end_date::DATE NOT IN ('1900-01-01', '2099-12-31')
)
SELECT project_manager_name, date_trunc('month', day)::DATE AS month, count(DISTINCT project_id) AS project_count,
       sum(hours) AS planned_hours
FROM days
GROUP BY ALL
