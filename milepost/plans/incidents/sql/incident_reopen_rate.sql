-- uses: incident_history_intervals
WITH v AS (
    SELECT *, (resolved_on_timestamp != TIMESTAMP '1900-01-01') IS TRUE AS resolved,
           list_position(['P1', 'P2', 'P3', 'P4'], priority) AS urgency
    FROM incident_history_intervals
), each AS (
    SELECT any_value(v.company) FILTER (v.valid_to IS NULL) AS company, bool_or(v.resolved) AS resolved,
           count(*) FILTER (old.resolved AND NOT v.resolved) AS reopened, bool_or(v.urgency < old.urgency) AS escalated
    FROM v LEFT JOIN v old ON old.incident_number = v.incident_number AND old.version = v.version - 1
    GROUP BY v.incident_number
)
SELECT company, count(*) AS incident_count, count(*) FILTER (resolved) AS resolved_count,
       count(*) FILTER (reopened > 0) AS reopened_count, count(*) FILTER (escalated) AS escalated_count,
       sum(reopened)::BIGINT AS reopenings, reopened_count / nullif(resolved_count, 0) AS reopen_rate
FROM each
GROUP BY company
