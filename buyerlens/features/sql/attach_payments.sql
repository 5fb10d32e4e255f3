SELECT * FROM stg_orders JOIN ingest_order_payments USING (order_id)
