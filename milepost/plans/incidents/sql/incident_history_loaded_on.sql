SELECT * FROM incident_history WHERE load_date = DATE '2025-06-30'
