SELECT coalesce(rfm_segment, 'all') AS rfm_segment, feature_name,
       count(amount) AS value_count, count(*) - count(amount) AS null_count,
       avg(amount) AS mean_value, stddev_samp(amount) AS stddev_value,
       min(amount) AS min_value, median(amount) AS median_value, max(amount) AS max_value
FROM feature_values
GROUP BY GROUPING SETS ((feature_name, feature_values.rfm_segment), (feature_name))
