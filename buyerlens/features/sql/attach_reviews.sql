SELECT * FROM stg_orders JOIN ingest_order_reviews USING (order_id)
