WITH answers AS (
    SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp, customer_state
    FROM clean_reviews JOIN stg_orders USING (order_id)
    WHERE review_id IS NOT NULL AND review_answer_timestamp IS NOT NULL AND customer_state IS NOT NULL
)
SELECT customer_state, window_start, count(*) AS review_count, count(*) FILTER (review_score < 3) AS low_count,
       low_count / review_count AS low_score_ratio
FROM (SELECT *, review_answer_timestamp::DATE - unnest(range(7))::INT AS window_start FROM answers)
GROUP BY customer_state, window_start
HAVING review_count >= 10 AND 4 * low_count >= review_count
