WITH measures AS (
    SELECT snapshot_date, customer_unique_id, max(order_date) AS last_date,
           count(*) AS frequency, round(sum(paid), 2)::DOUBLE AS monetary
    FROM purchases
    JOIN (SELECT DISTINCT last_day(order_date) AS snapshot_date FROM purchases) ON order_date <= snapshot_date
    GROUP BY ALL
), scores AS (
    SELECT snapshot_date, customer_unique_id, max(last_date)
           OVER month_end - last_date AS recency_days, frequency, monetary,
           ntile(4) OVER (month_end ORDER BY last_date, customer_unique_id) AS r_score,
           least(frequency, 3) AS f_score,
           ntile(4) OVER (month_end ORDER BY monetary, customer_unique_id) AS m_score
    FROM measures
    WINDOW month_end AS (PARTITION BY snapshot_date)
)
SELECT *,
       CASE WHEN r_score < 3 THEN if(m_score < 3, 'lapsed', 'at_risk_high_value')
            WHEN f_score > 1 THEN 'loyal'
            ELSE if(m_score < 3, 'recent', 'new_high_value') END AS rfm_segment
FROM scores
