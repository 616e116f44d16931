SELECT * EXCLUDE (variants)
FROM (
    SELECT *, count(*) OVER (PARTITION BY incident_number) AS variants
    FROM (SELECT * EXCLUDE (category), count(*) AS copies FROM incidents WHERE incident_number IS NOT NULL GROUP BY ALL)
)
WHERE variants = 1
