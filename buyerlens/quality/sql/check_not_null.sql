SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS key_1, '' AS key_2
FROM clean_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, customer_id AS key_1, '' AS key_2
FROM clean_customers WHERE customer_unique_id IS NULL
UNION ALL
SELECT 'orders' AS table_name, 'order_id' AS column_name, order_id AS key_1, '' AS key_2
FROM clean_orders WHERE order_id IS NULL
UNION ALL
SELECT 'orders' AS table_name, 'customer_id' AS column_name, order_id AS key_1, '' AS key_2
FROM clean_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, order_id AS key_1, order_item_id::VARCHAR AS key_2
FROM clean_items WHERE order_id IS NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, order_id AS key_1,
       payment_sequential::VARCHAR AS key_2
FROM clean_payments WHERE order_id IS NULL
