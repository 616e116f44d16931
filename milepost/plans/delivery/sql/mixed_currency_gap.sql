-- uses: order_value_parse, project_net_value
WITH orders AS (
    SELECT project_id, coalesce(currency, 'EUR') AS code,
           (amount::DECIMAL(38, 2) * 100)::HUGEINT * (factor * 100000)::HUGEINT AS numerator,
           nullif(quotation_per, 0)::HUGEINT * 100000 AS divisor,
           sign(numerator) * sign(divisor) * ((2 * abs(numerator) + abs(divisor)) // (2 * abs(divisor))) AS cents
    FROM order_value_parse
    WHERE amount IS NOT NULL
)
SELECT project_id, count(DISTINCT code) AS currency_count, count(*) - count(cents) AS unconverted_orders,
       (sum(cents)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS converted_value, net_value AS reported_value,
       (net_value - converted_value)::DECIMAL(38, 2) AS gap
FROM orders JOIN project_net_value USING (project_id)
GROUP BY project_id, net_value
HAVING currency_count > 1
