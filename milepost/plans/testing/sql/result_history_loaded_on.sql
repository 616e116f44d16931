-- uses: result_history_upsert
SELECT * FROM result_history_upsert WHERE load_date = DATE '2025-07-01'
