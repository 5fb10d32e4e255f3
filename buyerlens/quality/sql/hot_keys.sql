WITH ids AS (
    SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, customer_unique_id AS key_value
    FROM clean_customers
    UNION ALL
    SELECT 'orders' AS table_name, 'customer_id' AS column_name, customer_id AS key_value FROM clean_orders
    UNION ALL
    SELECT 'order_items' AS table_name, 'product_id' AS column_name, product_id AS key_value FROM clean_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'seller_id' AS column_name, seller_id AS key_value FROM clean_items
)
SELECT table_name, column_name, key_value, count(*) AS approx_count,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS total_count
FROM ids
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY 100 * approx_count >= total_count
