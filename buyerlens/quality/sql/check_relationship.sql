SELECT 'orders' AS table_name, 'customer_id' AS column_name, order_id AS key_1, '' AS key_2,
       customer_id AS missing_id
FROM ingest_orders ANTI JOIN ingest_customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, order_id AS key_1, order_item_id::VARCHAR AS key_2,
       order_id AS missing_id
FROM ingest_order_items ANTI JOIN ingest_orders USING (order_id)
WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, order_id AS key_1,
       payment_sequential::VARCHAR AS key_2,
       order_id AS missing_id
FROM ingest_order_payments ANTI JOIN ingest_orders USING (order_id)
WHERE order_id IS NOT NULL
