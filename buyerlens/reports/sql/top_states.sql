SELECT row_number() OVER (ORDER BY revenue DESC, customer_state) AS state_rank, customer_state, revenue,
       revenue / nullif((SELECT total_revenue FROM kpi_summary), 0) AS revenue_share
FROM revenue_by_state
WHERE customer_state IS NOT NULL
QUALIFY state_rank = 1
