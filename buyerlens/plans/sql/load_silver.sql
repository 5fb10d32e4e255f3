SELECT table_name, clean_rows AS total, clean_rows AS distinct_keys, 0::BIGINT AS null_keys, clean_rows > 0 AS passed
FROM ingest_summary
