WITH checkouts AS (
    SELECT DISTINCT order_id, customer_unique_id, order_purchase_timestamp AS bought
    FROM clean_orders JOIN ingest_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND customer_unique_id IS NOT NULL AND bought IS NOT NULL
      AND order_status NOT IN ('canceled', 'unavailable')
), pauses AS (
    SELECT *, bought > lag(bought) OVER (PARTITION BY customer_unique_id ORDER BY bought) + INTERVAL 30 MINUTE AS paused
    FROM checkouts
)
SELECT customer_unique_id, min(bought) AS session_start, max(bought) AS session_end, count(*) AS order_count
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_unique_id ORDER BY bought) AS visit FROM pauses)
GROUP BY customer_unique_id, visit
