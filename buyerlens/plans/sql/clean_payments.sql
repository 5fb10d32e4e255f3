SELECT order_id,
       try_cast(regexp_extract(payment_sequential, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS payment_sequential,
       payment_type,
       try_cast(regexp_extract(payment_installments, '^\s*([+-]?\d+)(\.\d*)?\s*$',
       1) AS INTEGER) AS payment_installments,
       CASE WHEN isfinite(try_cast(payment_value AS DOUBLE)) THEN try_cast(payment_value AS DOUBLE) END AS payment_value
FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM raw_order_payments)
