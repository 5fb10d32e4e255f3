SELECT *, min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM purchases
