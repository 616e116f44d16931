WITH pieces AS (
    SELECT order_number, project_id,
           regexp_replace(string_split(project_order_net_value, '*')[1], '^[\s\v]+|[\s\v]+$', '', 'g') AS number,
           string_split(project_order_net_value, '*')[2] AS currency
    FROM project_orders
)
SELECT order_number, project_id,
       CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN try_cast(number AS DECIMAL(18, 2)) END AS amount,
       currency, iso_code,
       if(coalesce(currency, 'EUR') = 'EUR', 1, eur)::DECIMAL(12, 5) AS factor,
       coalesce(quotation_per, 1) AS quotation_per
FROM pieces LEFT JOIN exchange_rates ON currency = iso_code
