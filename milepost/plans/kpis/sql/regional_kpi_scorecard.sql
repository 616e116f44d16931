-- uses: delivery_report_refresh, go_live_tickets, kpi_thresholds_current
WITH measures AS (
    SELECT project_region,
           100 * (sow_status = 'On Target')::INT AS sow, 100 * (htd_status != 'Not Started')::INT AS htd_completion,
           100 * (tts_status != 'Not Started')::INT AS tts_completion, 100 * successful::INT AS go_live_success_ratio,
           100 * (project_status = 'Red')::INT AS high_risk_projects, htd_lead_time, tts_lead_time
    FROM delivery_report_refresh LEFT JOIN go_live_tickets USING (project_id)
), scores AS (
    SELECT project_region, kpi, count(measure) AS basis, avg(measure) AS value
    FROM measures UNPIVOT INCLUDE NULLS (measure FOR kpi IN (COLUMNS(* EXCLUDE (project_region))))
    GROUP BY ALL
)
SELECT *, if(kpi IN ('high_risk_projects', 'htd_lead_time', 'tts_lead_time'), value <= threshold,
           value >= threshold) AS met
FROM scores LEFT JOIN kpi_thresholds_current USING (kpi)
