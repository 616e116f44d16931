WITH RECURSIVE below(project_id, status, root_project_id, depth) AS (
    SELECT project_id, if(parent_project_id IS NULL, 'rooted', 'broken'), project_id, 0
    FROM projects
    WHERE parent_project_id IS NULL OR parent_project_id NOT IN (SELECT project_id FROM projects)
    UNION ALL
    SELECT child.project_id, status, root_project_id, depth + 1
    FROM below JOIN projects child ON child.parent_project_id = below.project_id
)
SELECT project_id, coalesce(status, 'loop') AS status, root_project_id, depth
FROM projects LEFT JOIN below USING (project_id)
