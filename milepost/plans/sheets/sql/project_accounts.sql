-- uses: mapping_dimension_load
SELECT DISTINCT psa_project_id AS project_id, snow_account_id AS company
FROM mapping_dimension_load
WHERE psa_project_id IS NOT NULL AND snow_account_id IS NOT NULL
