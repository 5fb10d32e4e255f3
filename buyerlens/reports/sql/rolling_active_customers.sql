SELECT activity_date,
       count(DISTINCT customer_unique_id) FILTER (activity_date - order_date < 1) AS active_1d,
       count(DISTINCT customer_unique_id) FILTER (activity_date - order_date < 7) AS active_7d,
       count(DISTINCT customer_unique_id) FILTER (activity_date - order_date < 30) AS active_30d,
       count(DISTINCT customer_unique_id) AS active_90d
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM purchases)
LEFT JOIN purchases ON order_date BETWEEN activity_date - 89 AND activity_date
GROUP BY ALL
