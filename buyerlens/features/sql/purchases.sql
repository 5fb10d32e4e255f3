SELECT *, order_purchase_timestamp::DATE AS order_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS order_month
FROM valued_orders
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
