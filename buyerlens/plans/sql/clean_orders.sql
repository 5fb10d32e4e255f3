SELECT order_id, customer_id, lower(order_status) AS order_status,
       -- The cast drops an offset, so it is subtracted by hand.
       try_cast(COLUMNS('^.*(?:timestamp|_at|_date)$') AS TIMESTAMP) - coalesce(
           try_cast(ltrim(regexp_extract(COLUMNS('^.*(?:timestamp|_at|_date)$'), '[+-]\d\d:\d\d$'), '+')
               || ':00' AS INTERVAL),
           INTERVAL 0 MINUTE) AS '\0'
FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM raw_orders)
