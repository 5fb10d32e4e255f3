WITH sold AS (
    SELECT * FROM valid_order_details JOIN ingest_order_items USING (order_id) WHERE seller_id IS NOT NULL
), scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN ingest_order_reviews USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS customer_count,
       coalesce(sum(price::TEXT::DECIMAL(28, 6)), 0)::DOUBLE AS item_revenue, median(price) AS median_price,
       avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_shipment_ratio, avg_review_score
FROM sold LEFT JOIN scores USING (seller_id)
GROUP BY ALL
