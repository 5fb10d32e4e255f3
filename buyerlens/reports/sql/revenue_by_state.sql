SELECT customer_state, count(*) AS customer_count, sum(monetary::TEXT::DECIMAL(28, 2))::DOUBLE AS revenue
FROM customer_360
GROUP BY ALL
