SELECT DISTINCT ON (customer_unique_id) * EXCLUDE (order_id, order_status, order_purchase_timestamp)
FROM stg_orders
ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC
