-- uses: api_pages, api_page_items
WITH walk AS (
    SELECT list_no, list_key, unnest(range(1, n + 2))::INT AS page
    FROM (SELECT list_no, first(list_key) AS list_key, count(*) AS n FROM api_pages GROUP BY list_no)
), judged AS (
    SELECT list_no, walk.list_key, page AS stop_page,
           CASE WHEN p.page IS NULL THEN 'missing' WHEN items IS NULL THEN 'failed' WHEN len(items) = 0 THEN 'empty'
                WHEN NOT any_new THEN 'repeated' WHEN len(items) < 100 THEN 'short' END AS stop_reason,
           (sum(coalesce(len(items), 0)) OVER (PARTITION BY list_no ORDER BY page))::BIGINT AS items_read
    FROM walk
    LEFT JOIN api_pages p USING (list_no, page)
    LEFT JOIN (SELECT list_no, page, bool_or(is_new) AS any_new FROM api_page_items GROUP BY ALL) USING (list_no, page)
)
SELECT * FROM judged WHERE stop_reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_no ORDER BY stop_page) = 1
