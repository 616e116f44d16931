-- uses: mapping_dimension_load
SELECT DISTINCT test_project_id::BIGINT AS project_id FROM mapping_dimension_load WHERE test_project_id IS NOT NULL
