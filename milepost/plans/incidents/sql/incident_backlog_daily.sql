-- uses: incident_clean_records
WITH counted AS (
    SELECT priority, opened_on_timestamp::DATE AS opened, resolved_on_timestamp::DATE AS resolved
    FROM incident_clean_records
    WHERE opened_on_timestamp IS NOT NULL
      AND (resolved_on_timestamp >= opened_on_timestamp OR (resolved_on_timestamp IS NULL AND is_active))
)
SELECT day, priority, count(*) FILTER (opened = day) AS opened_count,
       count(*) FILTER (resolved = day) AS resolved_count,
       count(*) FILTER (opened <= day AND (resolved IS NULL OR resolved > day)) AS backlog
FROM (SELECT *, unnest(range(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS day FROM counted)
GROUP BY ALL
