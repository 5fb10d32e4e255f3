SELECT *
FROM basket_features
FULL JOIN (
    SELECT plans.*, shares.* EXCLUDE (customer_unique_id)
    FROM installment_features plans
    JOIN payment_shares shares ON shares.customer_unique_id IS NOT DISTINCT FROM plans.customer_unique_id
) USING (customer_unique_id)
