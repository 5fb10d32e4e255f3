SELECT 'customers' AS table_name, customer_id AS key_1, '' AS key_2,
       count(*) AS row_count, count(DISTINCT version) AS version_count,
       flatten([
           if(count(DISTINCT [customer_unique_id]) > 1, ['customer_unique_id'], []),
           if(count(DISTINCT [customer_zip_code_prefix]) > 1, ['customer_zip_code_prefix'], []),
           if(count(DISTINCT [customer_city]) > 1, ['customer_city'], []),
           if(count(DISTINCT [customer_state]) > 1, ['customer_state'], [])
       ]) AS differing_columns
FROM clean_customers version
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING version_count > 1
UNION ALL
SELECT 'orders' AS table_name, order_id AS key_1, '' AS key_2,
       count(*) AS row_count, count(DISTINCT version) AS version_count,
       flatten([
           if(count(DISTINCT [customer_id]) > 1, ['customer_id'], []),
           if(count(DISTINCT [order_status]) > 1, ['order_status'], []),
           if(count(DISTINCT [order_purchase_timestamp]) > 1, ['order_purchase_timestamp'], []),
           if(count(DISTINCT [order_approved_at]) > 1, ['order_approved_at'], []),
           if(count(DISTINCT [order_delivered_carrier_date]) > 1, ['order_delivered_carrier_date'], []),
           if(count(DISTINCT [order_delivered_customer_date]) > 1, ['order_delivered_customer_date'], []),
           if(count(DISTINCT [order_estimated_delivery_date]) > 1, ['order_estimated_delivery_date'], [])
       ]) AS differing_columns
FROM clean_orders version
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING version_count > 1
UNION ALL
SELECT 'order_items' AS table_name, order_id AS key_1, order_item_id::VARCHAR AS key_2,
       count(*) AS row_count, count(DISTINCT version) AS version_count,
       flatten([
           if(count(DISTINCT [product_id]) > 1, ['product_id'], []),
           if(count(DISTINCT [seller_id]) > 1, ['seller_id'], []),
           if(count(DISTINCT [shipping_limit_date]) > 1, ['shipping_limit_date'], []),
           if(count(DISTINCT [price]) > 1, ['price'], []),
           if(count(DISTINCT [freight_value]) > 1, ['freight_value'], [])
       ]) AS differing_columns
FROM clean_items version
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY order_id, order_item_id
HAVING version_count > 1
UNION ALL
SELECT 'order_payments' AS table_name, order_id AS key_1, payment_sequential::VARCHAR AS key_2,
       count(*) AS row_count, count(DISTINCT version) AS version_count,
       flatten([
           if(count(DISTINCT [payment_type]) > 1, ['payment_type'], []),
           if(count(DISTINCT [payment_installments]) > 1, ['payment_installments'], []),
           if(count(DISTINCT [payment_value]) > 1, ['payment_value'], [])
       ]) AS differing_columns
FROM clean_payments version
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
GROUP BY order_id, payment_sequential
HAVING version_count > 1
UNION ALL
SELECT 'order_reviews' AS table_name, review_id AS key_1, order_id::VARCHAR AS key_2,
       count(*) AS row_count, count(DISTINCT version) AS version_count,
       flatten([
           if(count(DISTINCT [review_score]) > 1, ['review_score'], []),
           if(count(DISTINCT [review_comment_title]) > 1, ['review_comment_title'], []),
           if(count(DISTINCT [review_comment_message]) > 1, ['review_comment_message'], []),
           if(count(DISTINCT [review_creation_date]) > 1, ['review_creation_date'], []),
           if(count(DISTINCT [review_answer_timestamp]) > 1, ['review_answer_timestamp'], [])
       ]) AS differing_columns
FROM clean_reviews version
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY review_id, order_id
HAVING version_count > 1
