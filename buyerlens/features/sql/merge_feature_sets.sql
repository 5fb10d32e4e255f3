SELECT * FROM basket_features FULL JOIN payment_shares USING (customer_unique_id)
