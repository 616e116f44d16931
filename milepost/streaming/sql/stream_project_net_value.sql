-- uses: project_net_value
SELECT * FROM project_net_value WHERE order_count > 0
