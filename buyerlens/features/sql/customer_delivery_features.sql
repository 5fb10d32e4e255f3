SELECT customer_unique_id, count(*) AS orders_placed,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) / count(*) AS excluded_ratio,
       count(*) FILTER (is_delivery) AS delivery_count,
       avg(took) FILTER (is_delivery) AS avg_delivery_days,
       avg((days_late > 0)::INT) FILTER (is_delivery) AS late_ratio,
       max(days_late) FILTER (is_delivery) AS max_days_late
FROM (
    SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS took,
           order_status = 'delivered' AND took >= 0 AS is_delivery,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late
    FROM resolve_customer
)
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
