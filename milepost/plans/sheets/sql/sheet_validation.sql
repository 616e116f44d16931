-- uses: sheet_number_cells
WITH sheets AS (
    SELECT upload_id, sheet_name, if(sheet_name = 'Sheet1', 4, 22) AS expected_width, max(len(cells))::INT AS width,
           count(*) FILTER (row_no > 0) AS data_rows, any_value(cells) FILTER (row_no = 0) AS header
    FROM sheet_rows
    WHERE sheet_name IN ('Sheet1', 'Thresholds')
    GROUP BY upload_id, sheet_name
), bad AS (
    SELECT upload_id, sheet_name, count(*) AS n
    FROM sheet_number_cells WHERE outcome IN ('fraction', 'out_of_range') GROUP BY ALL
)
SELECT sheets.*, coalesce(n, 0) AS bad_cells,
       CASE WHEN width != expected_width THEN 'wrong_width' WHEN n > 0 THEN 'bad_number' ELSE 'accepted' END AS status
FROM sheets LEFT JOIN bad USING (upload_id, sheet_name)
