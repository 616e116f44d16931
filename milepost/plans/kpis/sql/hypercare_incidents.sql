-- uses: project_accounts, incident_clean_records, kpi_thresholds_current
WITH spans AS (
    SELECT project_id, actual_gld_date::DATE + 1 AS first_day,
           least(actual_tts_date::DATE - 1, DATE '2025-07-01') AS final_day
    FROM projects WHERE actual_gld_date::DATE < DATE '2025-07-01'
), counts AS (
    SELECT project_id, greatest(final_day - first_day + 1, 0)::INT AS hypercare_days,
           count(incident_number) AS incident_count,
           count(*) FILTER (priority = 'P1') AS p1_count, count(*) FILTER (priority = 'P2') AS p2_count
    FROM spans
    JOIN project_accounts a USING (project_id)
    LEFT JOIN incident_clean_records i ON i.company = a.company
        AND opened_on_timestamp::DATE BETWEEN first_day AND final_day
    GROUP BY ALL
)
SELECT *, (p1_count > (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'hypercare_incident_p1'))::INT
        + (p2_count > (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'hypercare_incident_p2'))::INT > 0
            AS breached
FROM counts
