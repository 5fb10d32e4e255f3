SELECT order_id, customer_id, lower(order_status) AS order_status,
       -- The cast drops an offset, so it is subtracted by hand.
       try_cast(COLUMNS('^(?:order.*(?:timestamp|_at|_date)|exported_at)$') AS TIMESTAMP) - coalesce(
           try_cast(ltrim(regexp_extract(COLUMNS('^(?:order.*(?:timestamp|_at|_date)|exported_at)$'),
           '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
           INTERVAL 0 MINUTE) AS '\0',
       received_at
FROM (SELECT nullif(trim(COLUMNS(* EXCLUDE (received_at)), ' '), ''), received_at FROM raw_order_updates)
