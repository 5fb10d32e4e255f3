WITH texts AS (
    SELECT 'customers' AS table_name, * FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS table_name, * FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, *
    FROM raw_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_payments' AS table_name, *
    FROM raw_order_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_reviews' AS table_name, *
    FROM raw_order_reviews UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), cleaned AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_items) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_payments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_payments) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_reviews' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_reviews) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, row_count, blank_count, padded_count,
       row_count - blank_count - readable AS unreadable_count, distinct_count, max_length
FROM (
    SELECT table_name, column_name, count(*) AS row_count,
           count(*) FILTER (cell IS NULL OR trim(cell, ' ') = '') AS blank_count,
           count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count, max(length(cell)) AS max_length
    FROM texts
    GROUP BY ALL
)
NATURAL JOIN (
    SELECT table_name, column_name, count(cell) AS readable, count(DISTINCT cell) AS distinct_count
    FROM cleaned GROUP BY ALL
)
