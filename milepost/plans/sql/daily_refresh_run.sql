-- uses: mapping_dimension_load, threshold_dimension_load, account_pair_export, incident_history_upsert
-- uses: delivery_report_refresh, result_fact_refresh, result_history_upsert
SELECT 'mapping_dimension_load' AS job, count(*) AS row_count FROM mapping_dimension_load
UNION ALL SELECT 'threshold_dimension_load', count(*) FROM threshold_dimension_load
UNION ALL SELECT 'account_pair_export', count(*) FROM account_pair_export
UNION ALL SELECT 'problem_snapshot_refresh', count(*) FROM problems
UNION ALL SELECT 'incident_snapshot_refresh', count(*) FROM incidents
UNION ALL SELECT 'incident_history_upsert', count(*) FROM incident_history_upsert
UNION ALL SELECT 'delivery_report_refresh', count(*) FROM delivery_report_refresh
UNION ALL SELECT 'test_result_fact_refresh', count(*) FROM result_fact_refresh
UNION ALL SELECT 'test_result_history_upsert', count(*) FROM result_history_upsert
