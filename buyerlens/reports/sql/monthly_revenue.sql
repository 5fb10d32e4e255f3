WITH totals AS (
    SELECT order_month, count(*) AS order_count, count(DISTINCT customer_unique_id) AS customer_count,
           count(DISTINCT customer_unique_id) FILTER (order_month = cohort_month) AS new_customers,
           sum(paid)::DOUBLE AS revenue,
           coalesce(sum(paid) FILTER (order_month = cohort_month), 0)::DOUBLE AS new_customer_revenue,
           (sum(sum(paid)) OVER (ORDER BY order_month))::DOUBLE AS cumulative_revenue
    FROM cohort_purchases
    GROUP BY order_month
)
SELECT this.*, this.revenue / nullif(earlier.revenue, 0) - 1 AS revenue_growth
FROM totals this LEFT JOIN totals earlier ON earlier.order_month + INTERVAL 1 MONTH = this.order_month
