WITH h AS (
    SELECT incident_number, count(*) AS history_rows, count(*) FILTER (is_current) AS current_rows,
           min(load_date) FILTER (is_current) AS oldest_current, max(load_date) AS newest
    FROM incident_history WHERE incident_number IS NOT NULL GROUP BY ALL
)
SELECT incident_number, 'several_current' AS finding, history_rows, current_rows FROM h WHERE current_rows > 1
UNION SELECT incident_number, 'no_current', history_rows, current_rows FROM h WHERE current_rows = 0
UNION SELECT incident_number, 'stale_current', history_rows, current_rows FROM h WHERE oldest_current < newest
UNION SELECT incident_number, 'gone_from_source', history_rows, current_rows
      FROM h ANTI JOIN incidents USING (incident_number) WHERE current_rows > 0
UNION SELECT incident_number, 'never_loaded', 0, 0 FROM incidents ANTI JOIN h USING (incident_number)
    WHERE incident_number IS NOT NULL
