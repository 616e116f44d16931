"""Source schemas: the required columns of each source and their Spark types."""

# In their usual order: handover to delivery, plan agreed, acceptance test, go-live, transfer to support.
MILESTONES = ("htd", "pla", "uat", "gld", "tts")

# Incident priorities, from most to least urgent.
PRIORITIES = ("P1", "P2", "P3", "P4")

INCIDENT = {
    "incident_number": "string",
    "close_notes": "string",
    "priority": "string",
    "contact_type": "string",
    "opened_on_timestamp": "timestamp_ntz",
    "resolved_on_timestamp": "timestamp_ntz",
    "company": "string",
    "is_active": "boolean",
}

SOURCES = {
    "projects": {
        "project_id": "string",
        "opportunity_id": "string",
        "region_id": "string",
        "practice_id": "string",
        "parent_project_id": "string",
        "project_name": "string",
        "project_number": "string",
        "site_name": "string",
        "project_status": "string",
        "stage": "string",
        "project_record_type": "string",
        "sow_final_available": "string",
        "region_name": "string",
        "country_name": "string",
        "project_milestone": "string",
        "project_manager_name": "string",
        "opportunity_account_name": "string",
        "project_status_notes": "string",
        "domain": "string",
        "solid_complexity_level": "string",
        **{
            f"{date_type}_{milestone}_date": "timestamp_ntz"
            for milestone in MILESTONES
            for date_type in ("planned", "latest", "actual")
        },
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "planned_hours": "double",
        "is_active": "boolean",
        "is_milestone_relevant": "boolean",
    },
    "opportunities": {
        "opportunity_id": "string",
        "stage_name": "string",
        "expected_order_date": "timestamp_ntz",
    },
    "project_orders": {
        "order_number": "string",
        "project_id": "string",
        "project_order_net_value": "string",
        "booked_on_timestamp": "timestamp_ntz",
    },
    "exchange_rates": {
        "iso_code": "string",
        "eur": "decimal(12,5)",
        "quotation_per": "int",
    },
    "org_regions": {
        "region_id": "string",
        "region_name": "string",
        "region_id_chain": "string",
    },
    "practices": {"practice_id": "string", "practice_name": "string"},
    "incidents": {**INCIDENT, "category": "string"},
    "incident_history": {**INCIDENT, "is_current": "boolean", "load_date": "date"},
    "problems": {
        "problem_number": "string",
        "company_id": "string",
        "priority": "string",
        "opened_on_timestamp": "timestamp_ntz",
        "resolved_on_timestamp": "timestamp_ntz",
        "closed_on_timestamp": "timestamp_ntz",
        "short_description": "string",
    },
    "customer_accounts": {
        "system_id": "string",
        "account_name": "string",
        "address_type": "string",
    },
    "sheet_rows": {
        "upload_id": "bigint",
        "sheet_name": "string",
        "row_no": "int",
        "uploaded_at": "timestamp_ntz",
        "cells": "array<string>",
    },
    "api_responses": {
        "response_id": "bigint",
        "fetch_date": "date",
        "project_id": "bigint",
        "endpoint": "string",
        "parent_id": "bigint",
        "page": "int",
        "attempt": "int",
        "requested_at": "timestamp_ntz",
        "http_code": "int",
        "body": "string",
        "error": "string",
    },
    "time_entries": {
        "entry_id": "bigint",
        "revision": "int",
        "project_id": "string",
        "employee_id": "bigint",
        "work_date": "date",
        "total_hours": "decimal(6,2)",
        "billable_hours": "decimal(6,2)",
        "submitted_at": "timestamp_ntz",
    },
    "customer_feedback": {
        "feedback_id": "bigint",
        "project_id": "string",
        "account_id": "string",
        "score": "int",
        "answered_at": "timestamp_ntz",
    },
    "handover_reviews": {
        "review_id": "bigint",
        "project_id": "string",
        "reviewed_at": "timestamp_ntz",
        "outcome": "string",
    },
}
SOURCES["project_snapshots"] = {**SOURCES["projects"], "snapshot_date": "date"}
