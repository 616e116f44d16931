-- uses: sheet_validation, sheet_number_cells
SELECT upload_id, row_no, nullif(cells[1], '') AS psa_project_id, nullif(cells[2], '') AS psa_project_name,
       nullif(cells[3], '') AS snow_account_id, value AS test_project_id
FROM sheet_rows
JOIN sheet_validation USING (upload_id, sheet_name)
JOIN sheet_number_cells USING (upload_id, sheet_name, row_no)
WHERE sheet_name = 'Sheet1' AND status = 'accepted'
