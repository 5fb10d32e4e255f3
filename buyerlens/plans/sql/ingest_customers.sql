SELECT *
FROM clean_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
) = 1
