-- uses: api_list_items, api_call_outcomes, api_documents
-- Each list item and case detail, with its fields read as each type: null where a field is of another.
WITH records AS (
    SELECT fetch_date, project_id, endpoint, parent_id, item FROM api_list_items
    UNION ALL
    SELECT fetch_date, project_id, endpoint, parent_id, (document -> '$.result')::TEXT
    FROM api_documents SEMI JOIN api_call_outcomes USING (response_id)
    WHERE endpoint = 'testcase_detail' AND page = 1 AND json_type(document, '$.result') = 'OBJECT'
), fields AS (
    SELECT * EXCLUDE (item), json_keys(item) AS names,
           if(json_type(item) = 'OBJECT', json_extract(item, '$.*'), []) AS contents
    FROM records
)
SELECT fetch_date, project_id, endpoint, parent_id,
       map(names, [if(json_type(v) = 'VARCHAR', json_extract_string(v, '$'), NULL) FOR v IN contents]) AS texts,
       map(names, [if(json_type(v) = 'BOOLEAN', v::TEXT = 'true', NULL) FOR v IN contents]) AS flags,
       map(names, [if(regexp_full_match(v::TEXT, '-?\d+|"\d+"'), try_cast(trim(v::TEXT, '"') AS BIGINT), NULL)
           FOR v IN contents]) AS numbers,
       map(names, [nullif(v::TEXT, 'null') FOR v IN contents]) AS nested
FROM fields
