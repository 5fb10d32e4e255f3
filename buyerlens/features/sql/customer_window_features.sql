SELECT customer_unique_id,
       count(*) FILTER (days_ago < 30) AS orders_30d,
       count(*) FILTER (days_ago < 90) AS orders_90d,
       count(*) FILTER (days_ago < 365) AS orders_365d,
       coalesce(sum(paid) FILTER (days_ago < 30), 0)::DOUBLE AS spend_30d,
       coalesce(sum(paid) FILTER (days_ago < 90), 0)::DOUBLE AS spend_90d,
       coalesce(sum(paid) FILTER (days_ago < 365), 0)::DOUBLE AS spend_365d,
       median(gap)::DOUBLE AS median_gap_days, max(gap) AS max_gap_days
FROM (
    SELECT *, max(order_date) OVER () - order_date AS days_ago,
           order_date - lag(order_date) OVER (PARTITION BY customer_unique_id ORDER BY order_date) AS gap
    FROM purchases
)
GROUP BY ALL
