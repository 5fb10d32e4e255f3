WITH RECURSIVE shares AS (
    SELECT *, basket_count / sum(basket_count) OVER (PARTITION BY product_a) AS portion,
           count(DISTINCT product_a) OVER () AS products
    FROM product_links
), scores(iteration, product_id, partner_count, score) AS (
    SELECT 0, product_a, count(*), 1 / max(products) FROM shares GROUP BY product_a
    UNION ALL
    SELECT iteration + 1, product_b, count(*), 0.15::DOUBLE / max(products) + 0.85::DOUBLE * sum(score * portion)
    FROM scores JOIN shares ON product_a = product_id
    WHERE iteration < 20
    GROUP BY iteration, product_b
)
SELECT product_id, partner_count, score FROM scores WHERE iteration = 20
