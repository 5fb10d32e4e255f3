SELECT customer_unique_id, recency_days,
       ntile(4) OVER (ORDER BY recency_days DESC NULLS LAST, customer_unique_id NULLS FIRST) AS r_score
FROM recency_days
