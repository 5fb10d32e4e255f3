SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count
FROM basket_contents a JOIN basket_contents b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
