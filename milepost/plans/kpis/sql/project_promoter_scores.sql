-- uses: project_accounts, kpi_thresholds_current
WITH answers AS (SELECT DISTINCT * FROM customer_feedback WHERE score BETWEEN 0 AND 10), owned AS (
    SELECT project_id, score FROM answers
    UNION ALL
    SELECT project_accounts.project_id, score
    FROM answers JOIN project_accounts ON account_id = company WHERE answers.project_id IS NULL
)
SELECT *, nps >= (SELECT threshold FROM kpi_thresholds_current WHERE kpi = 'nps') AS met
FROM (
    SELECT project_id, count(*) AS answer_count, count(*) FILTER (score >= 9) AS promoters,
           count(*) FILTER (score <= 6) AS detractors, 100 * (promoters - detractors) / answer_count AS nps
    FROM owned SEMI JOIN projects USING (project_id) GROUP BY project_id
)
