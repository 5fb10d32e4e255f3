SELECT order_id, count(*) AS items_in_order, sum(price::TEXT::DECIMAL(28, 6))::DOUBLE AS items_value,
       sum(freight_value::TEXT::DECIMAL(28, 6))::DOUBLE AS freight_value
FROM ingest_order_items
GROUP BY order_id
