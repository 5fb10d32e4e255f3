SELECT order_purchase_timestamp::DATE AS order_date, customer_state, count(*) AS order_count,
       count(*) FILTER (payment_count = 0) AS unpaid_orders, sum(paid)::DOUBLE AS revenue
FROM valued_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
