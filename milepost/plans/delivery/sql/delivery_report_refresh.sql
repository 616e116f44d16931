-- uses: delivery_scope, project_net_value, project_milestone_status, project_labels
SELECT project_id, project_name, site_name AS project_site_id, l.project_status, stage AS project_stage, project_number,
       project_record_type, sow_final_available AS project_sow_final_available, region_name,
       country_name AS project_country, l.project_milestone,
       planned_htd_date::DATE AS project_htd_planned_date, latest_htd_date::DATE AS project_latest_htd_date,
       planned_uat_date::DATE AS project_uat_planned_date, latest_uat_date::DATE AS project_latest_uat_date,
       planned_gld_date::DATE AS project_gld_planned_date, latest_gld_date::DATE AS project_latest_gld_date,
       planned_tts_date::DATE AS project_tts_planned_date, latest_tts_date::DATE AS project_latest_tts_date,
       net_value, actual_htd_date::DATE AS project_htd_actual_date, actual_gld_date::DATE AS project_gld_actual_date,
       actual_tts_date::DATE AS project_tts_actual_date, project_manager_name AS contact_manager, sow_status,
       project_planned_hours, expected_order_date::DATE AS expected_order_date, stage_name AS opportunitystagename,
       opportunity_id AS opportunityid, actual_uat_date::DATE AS project_uat_actual_date,
       htd_status, uat_status, gld_status, tts_status, htd_lead_time, tts_lead_time,
       is_active AS project_is_active, is_in_hypercare, actual_pla_date::DATE AS project_pla_actual_date,
       planned_pla_date::DATE AS project_pla_planned_date, latest_pla_date::DATE AS project_latest_pla_date,
       end_date::DATE AS project_end_date, start_date::DATE AS project_start_date,
       parent_project_id AS project_parent_project, is_milestone_relevant AS not_milestone_relevant,
       opportunity_account_name AS project_account_name, curr_net_value, currency_code, project_region, uat_risk,
       TIMESTAMP '2025-07-01' AS load_timestamp, true AS isactive, project, project_status_notes, domain
FROM projects
JOIN delivery_scope USING (project_id)
JOIN project_net_value USING (project_id)
JOIN project_milestone_status USING (project_id)
JOIN project_labels l USING (project_id)
JOIN opportunities USING (opportunity_id)
WHERE verdict = 'in_scope'
