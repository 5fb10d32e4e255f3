SELECT table_name, count(in_range) AS total,
       count(DISTINCT [key_1, key_2]) FILTER (in_range IS NOT NULL) AS distinct_keys,
       count(in_range) FILTER (key_1 IS NULL OR key_2 IS NULL) AS null_keys,
       total > 0 AND total = distinct_keys AND null_keys = 0 AS passed
FROM (SELECT unnest(['customers', 'orders', 'order_items', 'order_payments', 'order_reviews']) AS table_name)
LEFT JOIN incoming_keys USING (table_name)
GROUP BY table_name
