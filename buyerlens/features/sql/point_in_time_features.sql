WITH pairs AS (
    SELECT this.order_id, this.customer_unique_id, this.order_purchase_timestamp,
           earlier.order_id AS earlier_id, earlier.paid, this.order_date - earlier.order_date AS days_between,
           count(review_score) AS reviews, sum(review_score) AS points
    FROM purchases this
    LEFT JOIN purchases earlier
        ON earlier.customer_unique_id = this.customer_unique_id
        AND earlier.order_purchase_timestamp < this.order_purchase_timestamp
    LEFT JOIN ingest_order_reviews review
        ON review.order_id = earlier.order_id AND review_answer_timestamp < this.order_purchase_timestamp
    GROUP BY ALL
)
SELECT order_id, customer_unique_id, order_purchase_timestamp,
       count(earlier_id) AS prior_orders, coalesce(sum(paid), 0)::DOUBLE AS prior_spend,
       min(days_between) AS days_since_previous, sum(reviews)::BIGINT AS prior_reviews,
       sum(points) / sum(reviews) AS prior_avg_review_score
FROM pairs
GROUP BY ALL
