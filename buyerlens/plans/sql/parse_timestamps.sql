SELECT * EXCLUDE (customer_id, order_status) FROM clean_orders
