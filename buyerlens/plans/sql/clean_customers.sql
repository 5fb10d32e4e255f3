SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(customer_city) AS customer_city, upper(customer_state) AS customer_state
FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM raw_customers)
