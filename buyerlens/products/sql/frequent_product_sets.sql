WITH RECURSIVE sizes AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest((baskets + 4999) // 5000, 5) AS threshold FROM basket_contents
), occurrences(products, order_id) AS (
    SELECT [product_id], order_id FROM basket_contents
    UNION ALL
    SELECT list_append(products, product_id), order_id
    FROM occurrences JOIN basket_contents USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT threshold FROM sizes)
)
SELECT products, len(products) AS set_size, count(*) AS basket_count, count(*) / (SELECT baskets FROM sizes) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
