SELECT *
FROM (
    SELECT coalesce(customer_unique_id, '') AS person, rfm_segment,
           COLUMNS(lambda name: NOT regexp_matches(name, '^customer_|_ts$|^[rfm]_score$|^rfm_'))::DOUBLE
    FROM customer_360
) UNPIVOT INCLUDE NULLS (amount FOR feature_name IN (COLUMNS(* EXCLUDE (person, rfm_segment))))
