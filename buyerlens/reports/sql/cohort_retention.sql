WITH grid AS (
    SELECT cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(order_month) FROM purchases))))
               AS months_since
    FROM (SELECT DISTINCT cohort_month FROM cohort_purchases)
)
SELECT cohort_month, months_since, count(DISTINCT customer_unique_id) AS cohort_size,
       count(DISTINCT customer_unique_id) FILTER (month_number = months_since) AS active_customers,
       active_customers / cohort_size AS retention,
       (sum(paid) FILTER (month_number <= months_since))::DOUBLE / cohort_size AS revenue_per_customer
FROM grid
JOIN (SELECT *, date_diff('month', cohort_month, order_month) AS month_number FROM cohort_purchases)
    USING (cohort_month)
GROUP BY cohort_month, months_since
