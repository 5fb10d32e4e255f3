SELECT customer_state,
       row_number() OVER (PARTITION BY customer_state ORDER BY monetary DESC, customer_unique_id) AS state_rank,
       customer_unique_id, customer_city, customer_zip_code_prefix, monetary, recency_days
FROM customer_360
WHERE rfm_segment = 'at_risk_high_value' AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
QUALIFY state_rank <= 100
