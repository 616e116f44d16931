-- uses: project_net_value
WITH placed AS (
    SELECT DISTINCT project_id, is_active, net_value, unnest(string_split(region_id_chain, ',')) AS region_id
    FROM projects JOIN project_net_value USING (project_id) JOIN org_regions USING (region_id)
)
SELECT region_id, region_name, count(project_id) AS project_count, count(*) FILTER (is_active) AS active_count,
       sum(net_value)::DECIMAL(20, 0) AS net_value
FROM org_regions LEFT JOIN placed USING (region_id)
GROUP BY ALL
