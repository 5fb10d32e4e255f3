WITH compared AS (
    SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address,
           address IS DISTINCT FROM lag(address) OVER timeline AS moved
    FROM purchases
    WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
), numbered AS (
    SELECT *, sum(moved::INT)
           OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS moves
    FROM compared
)
SELECT customer_unique_id, moves::BIGINT AS version_no, customer_zip_code_prefix, customer_city, customer_state,
       min(order_purchase_timestamp) AS valid_from,
       lead(min(order_purchase_timestamp)) OVER (PARTITION BY customer_unique_id ORDER BY moves) AS valid_to,
       count(*) AS order_count
FROM numbered
GROUP BY customer_unique_id, moves, customer_zip_code_prefix, customer_city, customer_state
