-- uses: threshold_dimension_load
SELECT kpi, threshold
FROM (
    SELECT * EXCLUDE (upload_id, row_no, uploaded_at) FROM threshold_dimension_load
    ORDER BY uploaded_at DESC, upload_id DESC, row_no DESC LIMIT 1
) UNPIVOT INCLUDE NULLS (threshold FOR kpi IN (COLUMNS(*)))
