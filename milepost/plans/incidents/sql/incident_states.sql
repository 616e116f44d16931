-- The rows of the history and of the source, each with its tracked values as text. In `state` the
-- value that stands for "nothing" is null, so that it equals null.
WITH both_sides AS (
    SELECT *, false AS in_source FROM incident_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (category), true AS in_source FROM incidents
), spelt AS (
    SELECT *, [close_notes, priority, contact_type, opened_on_timestamp::TEXT, resolved_on_timestamp::TEXT,
               company, is_active::TEXT] AS texts
    FROM both_sides
)
SELECT *,
       [nullif(texts[i], ['', '', '', '1900-01-01 00:00:00', '1900-01-01 00:00:00', '', 'false'][i])
           FOR i IN range(1, 8)] AS state,
       md5(concat_ws('||', texts[1], texts[2], texts[3], texts[4], texts[5], texts[6])) AS row_hash
FROM spelt
