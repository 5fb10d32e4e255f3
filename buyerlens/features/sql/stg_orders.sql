SELECT order_id, customer_unique_id, order_status, order_purchase_timestamp,
       customer_city, customer_state, customer_zip_code_prefix
FROM valid_order_details
