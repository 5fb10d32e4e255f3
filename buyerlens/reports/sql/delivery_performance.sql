SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS order_month, count(*) AS delivery_count,
       avg(took) AS avg_days, quantile_cont(took, 0.5) AS median_days, quantile_cont(took, 0.9) AS p90_days,
       avg((order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::INT) AS late_ratio
FROM (
    SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS took
    FROM valid_order_details
)
WHERE order_status = 'delivered' AND took >= 0
GROUP BY ALL
