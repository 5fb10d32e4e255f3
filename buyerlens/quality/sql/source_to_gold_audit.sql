WITH fates AS (
    SELECT order_id, customer_id,
           CASE WHEN records.customer_id IS NULL THEN 'unknown_customer'
                WHEN coalesce(order_status IN ('canceled', 'unavailable'), true) THEN 'excluded_status'
                ELSE 'counted' END AS fate
    FROM ingest_orders LEFT JOIN ingest_customers records USING (customer_id)
), exported(table_name, id, is_scored, has_key, place, amount) AS (
    SELECT 'customers', customer_id, true, customer_id IS NOT NULL, row_number() OVER (PARTITION BY customer_id), NULL
    FROM clean_customers
    UNION ALL
    SELECT 'orders', order_id, true, order_id IS NOT NULL, row_number() OVER (PARTITION BY order_id), NULL
    FROM clean_orders
    UNION ALL
    SELECT 'order_items', order_id, true, order_id IS NOT NULL AND order_item_id IS NOT NULL,
           row_number() OVER (PARTITION BY order_id, order_item_id
                              ORDER BY product_id, seller_id, shipping_limit_date, price, freight_value),
           coalesce(price, 0)::TEXT::DECIMAL(28, 6) + coalesce(freight_value, 0)::TEXT::DECIMAL(28, 6)
    FROM clean_items
    UNION ALL
    SELECT 'order_payments', order_id, true, order_id IS NOT NULL AND payment_sequential IS NOT NULL,
           row_number() OVER (PARTITION BY order_id, payment_sequential
                              ORDER BY payment_type, payment_installments, payment_value),
           coalesce(payment_value, 0)::TEXT::DECIMAL(28, 6)
    FROM clean_payments
    UNION ALL
    SELECT 'order_reviews', order_id, coalesce(review_score BETWEEN 1 AND 5, false) AS scored,
           review_id IS NOT NULL AND order_id IS NOT NULL,
           row_number() OVER (PARTITION BY review_id, order_id, scored), NULL
    FROM typed_reviews
)
SELECT table_name,
       CASE WHEN NOT is_scored THEN 'invalid_score'
            WHEN NOT has_key THEN 'null_key'
            WHEN place > 1 THEN 'duplicate'
            WHEN table_name <> 'customers' THEN coalesce(fate, 'unknown_order')
            WHEN id IN (SELECT customer_id FROM fates WHERE fate = 'counted') THEN 'counted'
            ELSE 'no_valid_order' END AS outcome,
       count(*) AS row_count, sum(amount)::DOUBLE AS amount
FROM exported LEFT JOIN fates ON id = order_id
GROUP BY ALL
