-- Each response once, with its body if that is a JSON object, and whether its success flag is set.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS document
    FROM api_responses
)
SELECT *, (document -> '$.isSuccess')::TEXT NOT IN ('false', 'null', '0', '0.0', '""', '[]', '{}') AS flag
FROM parsed
