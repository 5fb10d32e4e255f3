SELECT table_name,
       CASE WHEN NOT in_range THEN 'invalid_score'
            WHEN key_1 IS NULL OR key_2 IS NULL THEN 'null_key'
            WHEN row_number() OVER (PARTITION BY table_name, key_1, key_2, in_range) > 1 THEN 'duplicate' END AS reason,
       key_1, key_2
FROM incoming_keys
QUALIFY reason IS NOT NULL
