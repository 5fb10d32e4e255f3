WITH changes AS (
    SELECT order_id, order_status, exported_at
    FROM order_versions
    WINDOW timeline AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER timeline
)
SELECT order_id, row_number() OVER history AS version_no, order_status, exported_at AS valid_from,
       lead(exported_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
