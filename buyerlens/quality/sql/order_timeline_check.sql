WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['purchase', 'approval', 'carrier', 'delivery']) AS step_name,
           unnest([order_purchase_timestamp, order_approved_at,
                   order_delivered_carrier_date, order_delivered_customer_date]) AS reached
    FROM ingest_orders
)
SELECT order_id, step_name, lag(step_name) OVER life AS previous_step,
       (epoch_us(lag(reached) OVER life) - epoch_us(reached)) / 1e6 AS seconds_early
FROM steps
WHERE reached IS NOT NULL
WINDOW life AS (PARTITION BY order_id ORDER BY place)
QUALIFY seconds_early > 0
