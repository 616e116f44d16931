-- uses: order_value_parse
-- The value is worked out in whole numbers, since DuckDB divides decimals as doubles.
WITH totals AS (
    SELECT project_id, count(order_number) AS order_count, sum(amount) AS total, max(iso_code) AS currency_code,
           (total * 100)::HUGEINT * (max(factor) * 100000)::HUGEINT AS numerator,
           nullif(max(quotation_per), 0)::HUGEINT * 10000000 AS divisor
    FROM projects LEFT JOIN order_value_parse USING (project_id)
    GROUP BY project_id
)
SELECT project_id, order_count, total::DECIMAL(28, 2) AS curr_net_value, currency_code,
       try_cast(sign(numerator) * sign(divisor) * ((2 * abs(numerator) + abs(divisor)) // (2 * abs(divisor)))
           AS DECIMAL(10, 0)) AS net_value
FROM totals
