SELECT customer_unique_id, comment_ratio, avg_comment_length FROM customer_review_features
