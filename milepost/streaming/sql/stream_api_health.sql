SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS period_start, endpoint, count(*) AS request_count,
       count(*) - count(http_code) AS no_response_count, count(*) FILTER (http_code >= 400) AS http_error_count,
       count(*) FILTER (http_code = 429) AS throttled_count, count(*) FILTER (attempt > 1) AS retry_count
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
GROUP BY ALL
