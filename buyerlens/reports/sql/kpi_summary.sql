SELECT count(*) AS total_customers, sum(monetary::TEXT::DECIMAL(28, 2))::DOUBLE AS total_revenue,
       (2 * sum((avg_review_score * 100)::BIGINT) + count(avg_review_score))
           // nullif(2 * count(avg_review_score), 0) / 100 AS avg_review_score
FROM customer_360
