SELECT problem_number, company_id, priority, opened_on_timestamp,
       CASE WHEN closed_on_timestamp IS NOT NULL THEN 'closed' WHEN resolved_on_timestamp IS NOT NULL THEN 'resolved'
            ELSE 'open' END AS state,
       (coalesce(resolved_on_timestamp::DATE, closed_on_timestamp::DATE, DATE '2025-07-01')
           - opened_on_timestamp::DATE)::INT AS age_days
FROM problems
WHERE problem_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY problem_number
    ORDER BY closed_on_timestamp DESC NULLS LAST, resolved_on_timestamp DESC NULLS LAST,
             opened_on_timestamp DESC NULLS LAST, priority DESC NULLS LAST, company_id DESC NULLS LAST) = 1
