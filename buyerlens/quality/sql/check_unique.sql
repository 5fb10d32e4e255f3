SELECT table_name, if(table_name = 'orders', 'order_id', 'customer_id') AS column_name,
       key_1 AS bad_value, count(*) AS row_count
FROM incoming_keys
WHERE table_name IN ('customers', 'orders') AND key_1 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
