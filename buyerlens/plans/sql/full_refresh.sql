SELECT 'bronze' AS layer, table_name, clean_rows AS row_count, NULL::BIGINT AS failed_tests FROM ingest_summary
UNION ALL
SELECT 'silver', table_name, clean_rows, count(*) FILTER (NOT passed)
FROM ingest_summary JOIN quality_report USING (table_name)
GROUP BY table_name, clean_rows
UNION ALL
SELECT 'gold', table_name, row_count, failed_tests FROM build_gold
