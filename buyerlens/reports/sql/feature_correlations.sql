SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, count(a.amount + b.amount) AS pair_count,
       CASE WHEN count(DISTINCT a.amount) FILTER (b.amount IS NOT NULL) > 1
             AND count(DISTINCT b.amount) FILTER (a.amount IS NOT NULL) > 1
             THEN corr(a.amount, b.amount) END AS correlation
FROM feature_values a JOIN feature_values b ON a.person = b.person AND a.feature_name < b.feature_name
GROUP BY ALL
