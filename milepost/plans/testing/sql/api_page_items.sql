-- uses: api_pages
WITH items AS (
    SELECT list_key, list_no, page, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
    FROM api_pages WHERE page >= 1
)
SELECT *, nullif((item -> '$.id')::TEXT, 'null') AS id_json,
       id_json IS NULL OR row_number() OVER (PARTITION BY list_no, id_json ORDER BY page, position) = 1 AS is_new
FROM items
