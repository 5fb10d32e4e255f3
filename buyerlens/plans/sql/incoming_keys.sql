SELECT 'customers' AS table_name, customer_id AS key_1, '' AS key_2, true AS in_range
FROM clean_customers
UNION ALL
SELECT 'orders' AS table_name, order_id AS key_1, '' AS key_2, true AS in_range
FROM clean_orders
UNION ALL
SELECT 'order_items' AS table_name, order_id AS key_1, order_item_id::VARCHAR AS key_2, true AS in_range
FROM clean_items
UNION ALL
SELECT 'order_payments' AS table_name, order_id AS key_1, payment_sequential::VARCHAR AS key_2, true AS in_range
FROM clean_payments
UNION ALL
SELECT 'order_reviews' AS table_name, review_id AS key_1, order_id::VARCHAR AS key_2,
       coalesce(review_score BETWEEN 1 AND 5, false) AS in_range
FROM typed_reviews
