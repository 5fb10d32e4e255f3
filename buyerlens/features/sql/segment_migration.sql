WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS number FROM rfm_monthly_snapshots),
moves AS (
    SELECT this.snapshot_date, coalesce(earlier.rfm_segment, 'none') AS from_segment, this.rfm_segment AS to_segment,
           count(*) AS customer_count
    FROM numbered this
    LEFT JOIN numbered earlier
        ON earlier.customer_unique_id = this.customer_unique_id AND earlier.number = this.number - 1
    GROUP BY ALL
)
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY snapshot_date, from_segment) AS from_share FROM moves
