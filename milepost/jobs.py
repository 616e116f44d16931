"""Registry of the jobs available from the command line."""

from milepost.plans import catalog, daily
from milepost.plans.delivery import changes, portfolio, programmes, report, value
from milepost.plans.forecasts import go_live_delay, incident_volume, resolution_time
from milepost.plans.incidents import (
    accounts,
    history,
    history_checks,
    history_views,
    problems,
    service_levels,
    themes,
)
from milepost.plans.incidents import records as incident_records
from milepost.plans.kpis import (
    acceptance,
    dashboard,
    feedback,
    go_live,
    handover,
    limits,
    utilization,
    watch_lists,
)
from milepost.plans.sheets import account_export, dimensions, mapping_checks, validation
from milepost.plans.testing import api, availability, cases, fetches, results
from milepost.plans.testing import records as api_records
from milepost.streaming import api as api_streams
from milepost.streaming import history as history_streams
from milepost.streaming import incidents as incident_streams
from milepost.streaming import orders as order_streams

_ALL_JOBS = (
    # Orchestration
    daily.daily_refresh_run,
    catalog.catalog_refresh,
    catalog.catalog_table_publish,
    # Delivery
    changes.delivery_report_changes,
    changes.portfolio_value_bridge,
    portfolio.portfolio_value_rollup,
    portfolio.region_chain_rollup,
    portfolio.milestone_monthly_trend,
    portfolio.manager_monthly_load,
    programmes.project_hierarchy_roots,
    programmes.programme_value_rollup,
    report.delivery_report_refresh,
    report.delivery_scope,
    report.project_milestone_status,
    report.project_labels,
    value.order_value_parse,
    value.project_net_value,
    value.mixed_currency_gap,
    # Incidents and problems
    accounts.account_service_overview,
    accounts.approx_affected_accounts,
    accounts.approx_heavy_accounts,
    history.incident_history_upsert,
    history.incident_hash_cdc_append,
    history.incident_history_compaction,
    history.incident_history_strict_upsert,
    history.incident_full_hash_append,
    history_checks.incident_change_rule_audit,
    history_checks.incident_history_audit,
    history_views.incident_history_loaded_on,
    history_views.incident_latest_version,
    history_views.incident_history_intervals,
    history_views.incident_month_end_state,
    history_views.incident_field_changes,
    history_views.incident_reopen_rate,
    incident_records.incident_snapshot_refresh,
    incident_records.service_table_report,
    incident_records.incident_clean_records,
    problems.problem_snapshot_refresh,
    problems.problem_aging,
    problems.problem_preceding_incidents,
    service_levels.incident_backlog_daily,
    service_levels.incident_resolution_times,
    service_levels.approx_resolution_quantiles,
    themes.close_note_themes,
    # Sheets
    account_export.account_pair_export,
    dimensions.mapping_dimension_load,
    dimensions.threshold_dimension_load,
    dimensions.landed_sheets_load,
    dimensions.projects_to_fetch,
    dimensions.kpi_thresholds_current,
    mapping_checks.mapping_integrity,
    mapping_checks.mapping_account_suggestions,
    mapping_checks.mapping_link_groups,
    validation.sheet_validation,
    validation.sheet_number_cells,
    # Acceptance tests
    api.api_call_outcomes,
    api.api_list_status,
    api.api_list_items,
    api.api_schema_drift,
    api_records.run_records,
    api_records.content_records,
    api_records.case_records,
    api_records.case_detail_records,
    availability.project_availability,
    cases.case_steps,
    cases.case_coverage,
    cases.link_impact,
    fetches.fetch_resume_plan,
    fetches.fetch_summary,
    results.result_fact_refresh,
    results.result_history_upsert,
    results.result_history_loaded_on,
    # KPIs
    acceptance.uat_test_progress,
    acceptance.uat_test_rework,
    dashboard.regional_kpi_scorecard,
    dashboard.project_health_overview,
    dashboard.kpi_dashboard_all_measures,
    feedback.project_promoter_scores,
    go_live.go_live_tickets,
    go_live.hypercare_incidents,
    go_live.hypercare_daily_census,
    handover.handover_review_outcomes,
    limits.project_limit_checks,
    utilization.billable_utilization_monthly,
    watch_lists.uat_at_risk_projects,
    watch_lists.high_value_projects,
    # Forecasts
    go_live_delay.go_live_delay_model,
    incident_volume.incident_volume_forecast,
    resolution_time.incident_resolution_model,
    # Streaming
    api_streams.stream_result_fact,
    api_streams.stream_api_health,
    history_streams.stream_incident_history_upsert,
    history_streams.stream_incident_current_table,
    incident_streams.stream_incident_hourly_counts,
    incident_streams.stream_incident_bursts,
    incident_streams.stream_hypercare_alerts,
    order_streams.stream_project_net_value,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}

# Jobs that publish their own output table and read their result back from it.
SELF_PUBLISHING_JOBS = {
    account_export.account_pair_export,
    dimensions.mapping_dimension_load,
    dimensions.threshold_dimension_load,
    history.incident_history_upsert,
    history.incident_history_strict_upsert,
    history.incident_history_compaction,
    history.incident_hash_cdc_append,
    history.incident_full_hash_append,
    incident_records.incident_snapshot_refresh,
    problems.problem_snapshot_refresh,
    report.delivery_report_refresh,
    results.result_fact_refresh,
    results.result_history_upsert,
    *(job for name, job in JOBS.items() if name.startswith("stream_")),
}
