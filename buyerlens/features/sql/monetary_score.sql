SELECT customer_unique_id, monetary, ntile(4) OVER (ORDER BY monetary, customer_unique_id NULLS FIRST) AS m_score
FROM rfm_measures
