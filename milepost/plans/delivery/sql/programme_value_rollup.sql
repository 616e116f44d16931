-- uses: project_net_value
WITH RECURSIVE family(head, member) AS (
    SELECT project_id, project_id FROM projects
    UNION
    SELECT head, project_id FROM family JOIN projects ON parent_project_id = member
)
SELECT head AS project_id, count(*) AS member_count, sum(net_value)::DECIMAL(20, 0) AS net_value,
       count(actual_gld_date) AS live_count, max(planned_gld_date::DATE) AS last_planned_go_live
FROM family JOIN projects ON project_id = member JOIN project_net_value USING (project_id)
GROUP BY head
HAVING count(*) > 1
