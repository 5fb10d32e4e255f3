WITH totals AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month, payment_type,
           count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(payment_value::TEXT::DECIMAL(28, 6)), 0) AS paid, avg(payment_installments) AS avg_installments
    FROM attach_payments
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, payment_type, payment_count, order_count, paid::DOUBLE AS paid_value,
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY order_month), 0)::DOUBLE AS value_share, avg_installments
FROM totals
