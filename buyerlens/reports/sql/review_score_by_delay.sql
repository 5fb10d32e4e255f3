SELECT order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late,
       count(*) AS review_count, avg(review_score) AS avg_review_score, avg((review_score < 3)::INT) AS low_score_ratio,
       count(review_comment_message) / count(*) AS comment_ratio
FROM valid_order_details JOIN ingest_order_reviews USING (order_id)
GROUP BY ALL
