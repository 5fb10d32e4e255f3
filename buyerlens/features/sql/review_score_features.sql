SELECT customer_unique_id, review_count, avg_review_score, low_score_ratio FROM customer_review_features
