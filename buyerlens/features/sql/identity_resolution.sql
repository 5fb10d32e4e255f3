WITH RECURSIVE links AS (
    SELECT DISTINCT one.customer_unique_id AS here, other.customer_unique_id AS there
    FROM clean_customers one JOIN clean_customers other USING (customer_id)
    WHERE one.customer_unique_id <> other.customer_unique_id
), reach(customer_unique_id, reached) AS (
    SELECT customer_unique_id, customer_unique_id FROM clean_customers WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT customer_unique_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_unique_id, min(reached) AS master_id, count(*) AS group_size FROM reach GROUP BY ALL
