-- uses: api_list_stops
SELECT list_key.*, stop_page, stop_reason, items_read FROM api_list_stops
