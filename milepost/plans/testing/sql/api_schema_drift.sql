-- uses: api_list_items
WITH fields AS (
    SELECT fetch_date, endpoint, unnest(json_keys(item)) AS field,
           lower(json_type(unnest(json_extract(item, '$.*')))) AS kind
    FROM api_list_items WHERE json_type(item) = 'OBJECT'
), counts AS (
    SELECT fetch_date, endpoint, field,
           CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
                ELSE kind END AS json_type,
           count(*) AS item_count
    FROM fields GROUP BY ALL
)
SELECT *, min(fetch_date) OVER (PARTITION BY endpoint, field, json_type) AS first_seen FROM counts
