SELECT * FROM order_versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST) = 1
