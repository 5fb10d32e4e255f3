WITH tracked AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS opened, order_delivered_customer_date::DATE AS closed,
           order_estimated_delivery_date::DATE AS promised
    FROM valid_order_details
    WHERE opened IS NOT NULL AND NOT (order_status = 'delivered' AND closed IS NULL)
)
SELECT backlog_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (promised <= backlog_date) AS overdue_orders
FROM (SELECT unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY))::DATE AS backlog_date FROM tracked)
JOIN tracked ON opened <= backlog_date AND backlog_date < coalesce(closed, DATE 'infinity')
GROUP BY ALL
