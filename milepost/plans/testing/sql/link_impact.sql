-- uses: content_records
WITH linked AS (
    SELECT *, unnest(list_distinct([
        try_cast(json_extract_string(link, '$.id') AS BIGINT) FOR link IN json_extract(links, '$[*]')
        IF json_extract(link, '$.type')::TEXT = '"bug"'
            AND regexp_full_match(json_extract(link, '$.id')::TEXT, '-?\d+|"\d+"')
    ])) AS bug_id
    FROM content_records
    WHERE json_type(links) = 'ARRAY' AND fetch_date = (SELECT max(fetch_date) FROM api_responses)
)
SELECT project_id, bug_id, count(*) AS linked_tests,
       count(*) FILTER (result_text IN ('Failed', 'Blocked')) AS open_tests,
       count(DISTINCT testrun_id) AS run_count
FROM linked
GROUP BY ALL
