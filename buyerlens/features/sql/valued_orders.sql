SELECT stg_orders.*, count(payment_sequential) AS payment_count,
       coalesce(sum(payment_value::TEXT::DECIMAL(28, 6)), 0) AS paid
FROM stg_orders LEFT JOIN ingest_order_payments USING (order_id)
GROUP BY ALL
