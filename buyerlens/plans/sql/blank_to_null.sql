SELECT nullif(trim(COLUMNS(*), ' '), '') FROM raw_order_reviews
