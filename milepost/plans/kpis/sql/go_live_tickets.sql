-- uses: project_accounts, incident_clean_records, kpi_thresholds_current
WITH counts AS (
    SELECT project_id, actual_gld_date::DATE AS go_live_date,
           count(*) FILTER (priority = 'P1') AS p1_count, count(*) FILTER (priority = 'P2') AS p2_count
    FROM projects
    JOIN project_accounts a USING (project_id)
    LEFT JOIN incident_clean_records i ON i.company = a.company
        AND opened_on_timestamp::DATE - actual_gld_date::DATE BETWEEN 0 AND 6
    WHERE actual_gld_date::DATE < DATE '2025-07-01'
    GROUP BY ALL
)
SELECT *, (p1_count <= (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'gld_ticket_threshold_p1'))::INT
        + (p2_count <= (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'gld_ticket_threshold_p2'))::INT = 2
            AS successful
FROM counts
