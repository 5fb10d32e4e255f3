WITH sizes AS (SELECT product_id, count(*) AS baskets FROM basket_contents GROUP BY ALL)
SELECT product_a, product_b, basket_count,
       basket_count / a.baskets AS confidence_a_to_b, basket_count / b.baskets AS confidence_b_to_a,
       basket_count * (SELECT count(DISTINCT order_id) FROM basket_contents) / (a.baskets * b.baskets) AS lift
FROM product_links JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b
WHERE product_a < product_b AND basket_count >= 3
