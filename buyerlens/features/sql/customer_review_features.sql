-- (2 * 10^p * n + d) // (2 * d) is n / d in units of 10^-p, with halves rounded up and no floating point.
SELECT customer_unique_id, reviews AS review_count,
       (200 * points + reviews) // (2 * reviews) / 100 AS avg_review_score,
       (20000 * low + reviews) // (2 * reviews) / 10000 AS low_score_ratio,
       (20000 * comments + reviews) // (2 * reviews) / 10000 AS comment_ratio,
       (20 * letters + comments) // nullif(2 * comments, 0) / 10 AS avg_comment_length
FROM (
    SELECT customer_unique_id, count(*) AS reviews, sum(review_score) AS points,
           count(*) FILTER (review_score IN (1, 2)) AS low,
           count(review_comment_message) AS comments, sum(length(review_comment_message)) AS letters
    FROM attach_reviews
    GROUP BY ALL
)
