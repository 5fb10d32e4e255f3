WITH persons AS (
    SELECT list(order_date ORDER BY order_date) AS dates FROM purchases GROUP BY customer_unique_id
), durations AS (
    SELECT coalesce(dates[2], (SELECT max(order_date) FROM purchases)) - dates[1] AS duration_days,
           len(dates) > 1 AS returned
    FROM persons
), counts AS (
    SELECT duration_days, (sum(count(*)) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (returned) AS repurchased, count(*) FILTER (NOT returned) AS censored
    FROM durations
    GROUP BY duration_days
)
SELECT *, product(1 - repurchased / at_risk) OVER (ORDER BY duration_days) AS survival FROM counts
