-- uses: api_page_items, api_list_stops
SELECT unnest(i.list_key), page, position, id_json, item::TEXT AS item
FROM api_page_items i JOIN api_list_stops USING (list_no)
WHERE is_new AND page <= stop_page AND stop_reason != 'failed'
