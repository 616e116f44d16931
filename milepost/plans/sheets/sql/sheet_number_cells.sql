WITH cells AS (
    SELECT upload_id, sheet_name, row_no, position::INT AS position, cells[position] AS raw,
           regexp_replace(cells[position], '^[\s\v]+|[\s\v]+$', '', 'g') AS text
    FROM sheet_rows,
         unnest(CASE sheet_name WHEN 'Sheet1' THEN [4] WHEN 'Thresholds' THEN range(1, 23) END) AS t(position)
    WHERE row_no > 0
), judged AS (
    SELECT *, try_cast(text AS DOUBLE) AS number,
           CASE WHEN coalesce(text, '') = '' THEN 'blank'
                WHEN regexp_full_match(text, '(?i)[+-]?inf(inity)?') THEN 'out_of_range'
                WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'text'
                WHEN number != floor(number) THEN 'fraction'
                WHEN number NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
                ELSE 'ok' END AS outcome
    FROM cells
)
SELECT upload_id, sheet_name, row_no, position, raw, outcome, CASE WHEN outcome = 'ok' THEN number::INT END AS value
FROM judged
