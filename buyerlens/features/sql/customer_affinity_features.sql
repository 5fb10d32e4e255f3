WITH bought AS (
    SELECT *, count(seller_id) OVER (PARTITION BY customer_unique_id, seller_id) AS from_seller,
           count(DISTINCT order_id) OVER (PARTITION BY customer_unique_id, product_id) AS orders_with_product
    FROM stg_orders JOIN ingest_order_items USING (order_id)
    WHERE customer_unique_id IS NOT NULL
)
SELECT customer_unique_id, count(*) AS item_count,
       count(DISTINCT product_id) AS distinct_products, count(DISTINCT seller_id) AS distinct_sellers,
       count(DISTINCT product_id) FILTER (orders_with_product > 1) AS repeat_products,
       first(seller_id ORDER BY from_seller DESC, seller_id) AS top_seller_id,
       nullif(max(from_seller), 0) / count(*) AS top_seller_share
FROM bought
GROUP BY ALL
