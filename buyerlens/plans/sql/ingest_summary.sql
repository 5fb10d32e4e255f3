SELECT *, raw_rows - clean_rows AS dropped_rows
FROM (
    SELECT 'customers', (SELECT count(*) FROM raw_customers), count(*) FROM ingest_customers
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM raw_orders), count(*) FROM ingest_orders
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM raw_order_items), count(*) FROM ingest_order_items
    UNION ALL
    SELECT 'order_payments', (SELECT count(*) FROM raw_order_payments), count(*) FROM ingest_order_payments
    UNION ALL
    SELECT 'order_reviews', (SELECT count(*) FROM raw_order_reviews), count(*) FROM ingest_order_reviews
) counts(table_name, raw_rows, clean_rows)
