SELECT order_id, count(*) AS payment_count, sum(payment_value::TEXT::DECIMAL(28, 6))::DOUBLE AS order_value
FROM ingest_order_payments
GROUP BY ALL
