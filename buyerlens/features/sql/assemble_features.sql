SELECT * FROM rfm_measures NATURAL LEFT JOIN latest_profile NATURAL LEFT JOIN review_score_features
