-- uses: mapping_dimension_load
WITH m AS (
    SELECT DISTINCT psa_project_id AS project_id, snow_account_id AS account, test_project_id
    FROM mapping_dimension_load WHERE psa_project_id IS NOT NULL
)
SELECT project_id, 'unmapped' AS finding FROM projects ANTI JOIN m USING (project_id)
UNION SELECT project_id, 'unknown_project' FROM m ANTI JOIN projects USING (project_id)
UNION SELECT project_id, 'no_account' FROM m GROUP BY project_id HAVING count(account) = 0
UNION SELECT project_id, 'unknown_account' FROM m ANTI JOIN customer_accounts ON account = system_id
      WHERE account IS NOT NULL
UNION SELECT project_id, 'several_accounts' FROM m GROUP BY project_id HAVING count(DISTINCT account) > 1
UNION SELECT project_id, 'shared_test_project' FROM m
      WHERE test_project_id IN (SELECT test_project_id FROM m GROUP BY ALL HAVING count(DISTINCT project_id) > 1)
