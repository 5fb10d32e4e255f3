WITH ranked AS (
    SELECT customer_unique_id, monetary, monetary::TEXT::DECIMAL(28, 2) AS spend,
           row_number() OVER biggest_first AS spend_rank,
           sum(spend) OVER biggest_first AS so_far, sum(spend) OVER () AS revenue
    FROM rfm_measures
    WHERE customer_unique_id IS NOT NULL AND monetary > 0
    WINDOW biggest_first AS (ORDER BY monetary DESC, customer_unique_id)
)
SELECT customer_unique_id, monetary, spend_rank, so_far::DOUBLE / revenue::DOUBLE AS cumulative_share,
       CASE WHEN so_far - spend < 0.8 * revenue THEN 'A' WHEN so_far - spend < 0.95 * revenue THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
