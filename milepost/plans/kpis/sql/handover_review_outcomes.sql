WITH reviews AS (
    SELECT DISTINCT review_id, project_id, reviewed_at,
           translate(regexp_replace(outcome, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS verdict
    FROM handover_reviews WHERE verdict IN ('ready', 'not ready', 'sent back')
)
SELECT project_id, count(*) AS review_count, count(*) FILTER (verdict = 'sent back') AS sent_back_count,
       first(verdict ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS last_outcome,
       (min(reviewed_at) FILTER (verdict = 'ready'))::DATE AS first_ready_date,
       CASE WHEN actual_htd_date IS NOT NULL
            THEN first_ready_date IS NULL OR first_ready_date > actual_htd_date::DATE END AS handed_over_unready
FROM reviews JOIN projects USING (project_id)
GROUP BY project_id, actual_htd_date
