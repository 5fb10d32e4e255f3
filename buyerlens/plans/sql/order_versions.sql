SELECT *, NULL::TIMESTAMP AS exported_at FROM ingest_orders
UNION ALL
SELECT * EXCLUDE (received_at)
FROM typed_updates
WHERE order_id IS NOT NULL AND exported_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, exported_at
    ORDER BY customer_id, order_status, order_purchase_timestamp, order_approved_at,
             order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
) = 1
