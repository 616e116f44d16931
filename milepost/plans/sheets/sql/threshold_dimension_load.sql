-- uses: sheet_validation, sheet_number_cells
SELECT upload_id, row_no, uploaded_at,
       v[1] AS high_risk_projects, v[2] AS sow, v[3] AS high_value_projects_dasb,
       v[4] AS htd_lead_time, v[5] AS htd_rework, v[6] AS htd_completion, v[7] AS htd_readiness, v[8] AS htd_not_ready,
       v[9] AS uat_pass_rate, v[10] AS uat_completion, v[11] AS uat_rework, v[12] AS uat_at_risk,
       v[13] AS gld_ticket_threshold_p1, v[14] AS gld_ticket_threshold_p2, v[15] AS go_live_success_ratio,
       v[16] AS hypercare_incident_p1, v[17] AS hypercare_incident_p2, v[18] AS tts_lead_time, v[19] AS tts_completion,
       v[20] AS billable_utilization, v[21] AS nps, v[22] AS extended_hypercare_cases
FROM (
    SELECT upload_id, row_no, uploaded_at, list(value ORDER BY position) AS v
    FROM sheet_rows
    JOIN sheet_validation USING (upload_id, sheet_name)
    JOIN sheet_number_cells USING (upload_id, sheet_name, row_no)
    WHERE sheet_name = 'Thresholds' AND status = 'accepted'
    GROUP BY ALL
)
