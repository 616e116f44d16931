-- uses: incident_states
WITH daily AS (
    SELECT * EXCLUDE (in_source) FROM incident_states
    WHERE NOT in_source AND incident_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY incident_number, load_date
        ORDER BY is_current DESC NULLS LAST, close_notes DESC NULLS LAST, priority DESC NULLS LAST,
                 contact_type DESC NULLS LAST, opened_on_timestamp DESC NULLS LAST,
                 resolved_on_timestamp DESC NULLS LAST, company DESC NULLS LAST, is_active DESC NULLS LAST) = 1
)
SELECT *, (row_number() OVER loads)::INT AS version, lead(load_date) OVER loads AS valid_to,
       lag(texts) OVER loads AS old_texts, lag(state) OVER loads AS old_state
FROM daily
WINDOW loads AS (PARTITION BY incident_number ORDER BY load_date)
