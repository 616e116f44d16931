WITH slips AS (
    SELECT *, [
        CASE WHEN pair[1] IS NULL THEN 'Not Started' WHEN pair[1]::DATE <= pair[2]::DATE THEN 'On Time'
             WHEN pair[2] IS NULL THEN 'Not Planned' ELSE 'Delayed' END
        FOR pair IN [[actual_htd_date, planned_htd_date], [actual_uat_date, planned_uat_date],
                     [actual_gld_date, planned_gld_date], [actual_tts_date, planned_tts_date]]
    ] AS statuses
    FROM projects LEFT JOIN opportunities USING (opportunity_id)
)
SELECT project_id, statuses[1] AS htd_status, statuses[2] AS uat_status, statuses[3] AS gld_status,
       statuses[4] AS tts_status,
       (actual_htd_date::DATE - expected_order_date::DATE)::INT AS htd_lead_time,
       (actual_tts_date::DATE - actual_gld_date::DATE)::INT AS tts_lead_time,
       (planned_gld_date::DATE - planned_uat_date::DATE)::INT AS uat_risk,
       if(actual_gld_date::DATE < DATE '2025-07-01'
           AND (actual_tts_date IS NULL OR actual_tts_date::DATE > DATE '2025-07-01'),
          'Yes', 'No') AS is_in_hypercare
FROM slips
