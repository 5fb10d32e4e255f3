SELECT max(order_purchase_timestamp) AS ref_ts FROM stg_orders
