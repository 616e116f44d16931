-- uses: incident_history_intervals
SELECT month_end, priority, count(*) AS known_count, count(*) FILTER (is_active) AS active_count,
       count(*) FILTER (resolved_on_timestamp IS NULL
           OR resolved_on_timestamp = TIMESTAMP '1900-01-01') AS unresolved_count
FROM (SELECT last_day(range) AS month_end FROM range(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 MONTH))
JOIN incident_history_intervals ON valid_from <= month_end AND (valid_to IS NULL OR valid_to > month_end)
GROUP BY ALL
