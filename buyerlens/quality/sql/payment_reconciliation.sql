WITH entries AS (
    SELECT order_id, 'bill' AS kind, unnest([price, freight_value])::TEXT::DECIMAL(28, 6) AS amount
    FROM ingest_order_items
    UNION ALL
    SELECT order_id, 'payment', payment_value::TEXT::DECIMAL(28, 6) FROM ingest_order_payments
), balances AS (
    SELECT order_id,
           coalesce(sum(amount) FILTER (kind = 'bill'), 0) AS owed,
           coalesce(sum(amount) FILTER (kind = 'payment'), 0) AS received,
           CASE WHEN count(*) FILTER (kind = 'bill') = 0 THEN 'no_items'
                WHEN count(*) FILTER (kind = 'payment') = 0 THEN 'no_payment'
                WHEN count(amount) < count(*) THEN 'unknown_amount'
                WHEN received - owed < -0.01 THEN 'underpaid'
                WHEN received - owed > 0.01 THEN 'overpaid' END AS issue
    FROM stg_orders LEFT JOIN entries USING (order_id)
    GROUP BY order_id
)
SELECT order_id, issue, owed::DOUBLE AS billed, received::DOUBLE AS paid, (received - owed)::DOUBLE AS difference
FROM balances
WHERE issue IS NOT NULL
