SELECT order_id,
       try_cast(regexp_extract(order_item_id, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS order_item_id,
       product_id, seller_id,
       -- The cast drops an offset, so it is subtracted by hand.
       try_cast(COLUMNS('shipping_limit_date') AS TIMESTAMP) - coalesce(
           try_cast(ltrim(regexp_extract(COLUMNS('shipping_limit_date'), '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
           INTERVAL 0 MINUTE) AS '\0',
       CASE WHEN isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS price,
       CASE WHEN isfinite(try_cast(freight_value AS DOUBLE)) THEN try_cast(freight_value AS DOUBLE) END AS freight_value
FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM raw_order_items)
