SELECT *
FROM clean_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, payment_sequential
    ORDER BY payment_type, payment_installments, payment_value
) = 1
