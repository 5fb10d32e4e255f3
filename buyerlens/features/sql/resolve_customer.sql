SELECT customer_id, * EXCLUDE (customer_id) FROM ingest_orders JOIN ingest_customers USING (customer_id)
