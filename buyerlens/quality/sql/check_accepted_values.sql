SELECT 'orders' AS table_name, 'order_status' AS column_name, order_status AS bad_value, count(*) AS row_count
FROM clean_orders
WHERE order_status NOT IN
    ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'order_reviews', 'review_score', review_score::VARCHAR, count(*)
FROM typed_reviews
WHERE review_score NOT BETWEEN 1 AND 5
GROUP BY review_score
