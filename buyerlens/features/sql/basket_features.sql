-- (2 * 10^p * n + d) // (2 * d) is n / d in units of 10^-p, with halves rounded up and no floating point.
SELECT customer_unique_id,
       (200 * units + baskets) // (2 * baskets) / 100 AS avg_basket_size,
       sign(price) * ((200 * abs(price) + 1000000 * units) // (2000000 * units)) / 100 AS avg_item_price,
       sign(freight) * ((abs(freight) + 5000) // 10000) / 100 AS total_freight,
       sign(freight) * sign(price) * ((20000 * abs(freight) + abs(price)) // nullif(2 * abs(price), 0)) / 10000
           AS freight_to_price_ratio
FROM (
    SELECT customer_unique_id, count(*) AS units, count(DISTINCT order_id) AS baskets,
           sum((price::TEXT::DECIMAL(28, 6) * 1000000)::HUGEINT) AS price,
           sum((freight_value::TEXT::DECIMAL(28, 6) * 1000000)::HUGEINT) AS freight
    FROM stg_orders JOIN ingest_order_items USING (order_id)
    GROUP BY customer_unique_id
)
