-- uses: incident_durations
SELECT date_trunc('month', opened_on_timestamp)::DATE AS opened_month, priority, count(*) AS incident_count,
       avg(hours) AS mean_hours,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM incident_durations
GROUP BY ALL
