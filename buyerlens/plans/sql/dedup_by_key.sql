SELECT *, count(*) OVER same_key AS row_count
FROM clean_items
WINDOW same_key AS (PARTITION BY order_id, order_item_id)
QUALIFY row_number() OVER (same_key ORDER BY product_id, seller_id, shipping_limit_date, price, freight_value) = 1
