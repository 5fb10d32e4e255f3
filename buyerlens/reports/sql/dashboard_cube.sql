SELECT grouping(customer_state) = 1 AS all_states, grouping(rfm_segment) = 1 AS all_segments, customer_state,
       rfm_segment,
       count(*) AS customer_count, sum(frequency)::BIGINT AS order_count,
       sum(monetary::TEXT::DECIMAL(28, 2))::DOUBLE AS revenue,
       count(*) FILTER (frequency >= 2) / count(*) AS repeat_ratio, avg(avg_review_score) AS avg_review_score
FROM customer_360
GROUP BY CUBE (customer_state, rfm_segment)
HAVING count(*) > 0
