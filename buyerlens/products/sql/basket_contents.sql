SELECT DISTINCT order_id, product_id
FROM ingest_order_items SEMI JOIN stg_orders USING (order_id)
WHERE product_id IS NOT NULL
