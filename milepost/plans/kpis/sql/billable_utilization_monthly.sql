-- uses: kpi_thresholds_current
WITH entries AS (
    SELECT project_id, work_date, total_hours AS worked, coalesce(billable_hours, 0) AS billed
    FROM time_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1
)
SELECT project_id, date_trunc('month', work_date)::DATE AS month, count(*) AS entry_count,
       sum(worked)::DECIMAL(18, 2) AS total_hours, sum(billed)::DECIMAL(18, 2) AS billable_hours,
       100 * sum(billed) / nullif(sum(worked), 0) AS utilization_pct,
       100 * sum(billed) >= nullif(sum(worked), 0)
           * (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'billable_utilization') AS met
FROM entries SEMI JOIN projects USING (project_id)
WHERE work_date IS NOT NULL AND billed BETWEEN 0 AND worked
GROUP BY 1, 2
