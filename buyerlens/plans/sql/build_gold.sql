SELECT table_name, row_count, column_count::BIGINT AS column_count,
       count(*) AS tests_run, count(*) FILTER (NOT passed) AS failed_tests
FROM (
    SELECT 'customer_rfm', count(*), 10 FROM customer_rfm
    UNION ALL
    SELECT 'customer_review_features', count(*), 6 FROM customer_review_features
    UNION ALL
    SELECT 'customer_basket_payment_features', count(*), 11 FROM customer_basket_payment_features
    UNION ALL
    SELECT 'customer_360', count(*), 29 FROM customer_360
) sizes(table_name, row_count, column_count)
JOIN quality_report USING (table_name)
GROUP BY ALL
