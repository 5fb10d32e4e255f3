SELECT * FROM stg_orders JOIN order_basket USING (order_id)
