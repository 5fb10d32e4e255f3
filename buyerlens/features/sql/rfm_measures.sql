SELECT customer_unique_id, count(*) AS frequency, round(sum(paid), 2)::DOUBLE AS monetary,
       min(order_purchase_timestamp) AS first_order_ts, max(order_purchase_timestamp) AS last_order_ts
FROM valued_orders
GROUP BY ALL
