SELECT * EXCLUDE (category), DATE '2025-07-01' AS load_date FROM incidents
