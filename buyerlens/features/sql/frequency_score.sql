SELECT customer_unique_id, frequency, least(frequency, 3) AS f_score FROM rfm_measures
