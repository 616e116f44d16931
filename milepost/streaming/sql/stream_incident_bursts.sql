WITH events AS (
    SELECT DISTINCT company, incident_number, opened_on_timestamp AS opened FROM incidents
    WHERE company IS NOT NULL AND incident_number IS NOT NULL AND opened_on_timestamp IS NOT NULL
), gaps AS (
    SELECT *, opened >= lag(opened) OVER (PARTITION BY company ORDER BY opened) + INTERVAL 30 MINUTE AS starts
    FROM events
)
SELECT company, min(opened) AS first_opened, max(opened) AS last_opened, count(*) AS incident_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY company ORDER BY opened) AS burst FROM gaps)
GROUP BY company, burst
HAVING count(*) >= 3
