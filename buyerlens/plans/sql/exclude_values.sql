SELECT * FROM ingest_orders WHERE order_status NOT IN ('canceled', 'unavailable')
