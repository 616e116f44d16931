-- uses: mapping_dimension_load
WITH RECURSIVE m AS (
    SELECT DISTINCT psa_project_id AS project_id, unnest(['a' || snow_account_id, 't' || test_project_id]) AS link
    FROM mapping_dimension_load WHERE psa_project_id IS NOT NULL
), stars AS (
    SELECT project_id, min(project_id) OVER (PARTITION BY link) AS hub FROM m WHERE link IS NOT NULL
), edges AS (
    SELECT project_id AS a, hub AS b FROM stars UNION SELECT hub, project_id FROM stars
), reach(project_id, origin) AS (
    SELECT project_id, project_id FROM m
    UNION
    SELECT b, origin FROM reach JOIN edges ON a = project_id WHERE origin < b
)
SELECT project_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY project_id
