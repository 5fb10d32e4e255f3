SELECT order_id, customer_unique_id, customer_state, order_purchase_timestamp,
       coalesce(items_in_order, 0) AS item_count, items_value, freight_value, payment_count,
       paid::DOUBLE AS order_value,
       count(review_id) AS review_count, avg(review_score) AS avg_review_score
FROM valued_orders LEFT JOIN order_basket USING (order_id) LEFT JOIN ingest_order_reviews USING (order_id)
GROUP BY ALL
