SELECT review_id, order_id,
       try_cast(regexp_extract(review_score, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS review_score,
       review_comment_title, review_comment_message,
       -- The cast drops an offset, so it is subtracted by hand.
       try_cast(COLUMNS('^.*(?:timestamp|_date)$') AS TIMESTAMP) - coalesce(
           try_cast(ltrim(regexp_extract(COLUMNS('^.*(?:timestamp|_date)$'), '[+-]\d\d:\d\d$'), '+')
               || ':00' AS INTERVAL),
           INTERVAL 0 MINUTE) AS '\0'
FROM blank_to_null
