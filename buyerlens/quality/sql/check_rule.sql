SELECT customer_unique_id, monetary FROM customer_rfm WHERE least(monetary, recency_days) < 0
