SELECT *, failures = 0 AS passed
FROM (VALUES
    ('customers', 'unique', 'customer_id', (
        SELECT count(*) FROM (SELECT customer_id FROM ingest_customers
                              GROUP BY 1 HAVING count(customer_id) > 1))),
    ('orders', 'unique', 'order_id', (
        SELECT count(*) FROM (SELECT order_id FROM ingest_orders
                              GROUP BY 1 HAVING count(order_id) > 1))),
    ('customer_rfm', 'unique', 'customer_unique_id', (
        SELECT count(*) FROM (SELECT customer_unique_id FROM customer_rfm
                              GROUP BY 1 HAVING count(customer_unique_id) > 1))),
    ('customer_review_features', 'unique', 'customer_unique_id', (
        SELECT count(*) FROM (SELECT customer_unique_id FROM customer_review_features
                              GROUP BY 1 HAVING count(customer_unique_id) > 1))),
    ('customer_basket_payment_features', 'unique', 'customer_unique_id', (
        SELECT count(*) FROM (SELECT customer_unique_id FROM customer_basket_payment_features
                              GROUP BY 1 HAVING count(customer_unique_id) > 1))),
    ('customer_360', 'unique', 'customer_unique_id', (
        SELECT count(*) FROM (SELECT customer_unique_id FROM customer_360
                              GROUP BY 1 HAVING count(customer_unique_id) > 1))),
    ('customers', 'not_null', 'customer_id', (
        SELECT count(*) FROM ingest_customers WHERE customer_id IS NULL)),
    ('customers', 'not_null', 'customer_unique_id', (
        SELECT count(*) FROM ingest_customers WHERE customer_unique_id IS NULL)),
    ('orders', 'not_null', 'order_id', (
        SELECT count(*) FROM ingest_orders WHERE order_id IS NULL)),
    ('orders', 'not_null', 'customer_id', (
        SELECT count(*) FROM ingest_orders WHERE customer_id IS NULL)),
    ('order_items', 'not_null', 'order_id', (
        SELECT count(*) FROM ingest_order_items WHERE order_id IS NULL)),
    ('order_payments', 'not_null', 'order_id', (
        SELECT count(*) FROM ingest_order_payments WHERE order_id IS NULL)),
    ('customer_rfm', 'not_null', 'customer_unique_id', (
        SELECT count(*) FROM customer_rfm WHERE customer_unique_id IS NULL)),
    ('customer_review_features', 'not_null', 'customer_unique_id', (
        SELECT count(*) FROM customer_review_features WHERE customer_unique_id IS NULL)),
    ('customer_basket_payment_features', 'not_null', 'customer_unique_id', (
        SELECT count(*) FROM customer_basket_payment_features WHERE customer_unique_id IS NULL)),
    ('customer_360', 'not_null', 'customer_unique_id', (
        SELECT count(*) FROM customer_360 WHERE customer_unique_id IS NULL)),
    ('customer_360', 'not_null', 'customer_state', (
        SELECT count(*) FROM customer_360 WHERE customer_state IS NULL)),
    ('orders', 'relationships', 'customer_id', (
        SELECT count(*) FROM check_relationship WHERE table_name = 'orders')),
    ('order_items', 'relationships', 'order_id', (
        SELECT count(*) FROM check_relationship WHERE table_name = 'order_items')),
    ('order_payments', 'relationships', 'order_id', (
        SELECT count(*) FROM check_relationship WHERE table_name = 'order_payments')),
    ('orders', 'accepted_values', 'order_status', (
        SELECT count(DISTINCT order_status) FROM ingest_orders WHERE order_status NOT IN
            ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'))),
    ('order_reviews', 'accepted_values', 'review_score', (
        SELECT count(DISTINCT review_score) FROM ingest_order_reviews WHERE review_score NOT IN (1, 2, 3, 4, 5))),
    ('customer_rfm', 'accepted_values', 'r_score', (
        SELECT count(DISTINCT r_score) FROM customer_rfm WHERE r_score NOT IN (1, 2, 3, 4))),
    ('customer_rfm', 'accepted_values', 'rfm_segment', (
        SELECT count(DISTINCT rfm_segment) FROM customer_rfm WHERE rfm_segment NOT IN
            ('loyal', 'new_high_value', 'recent', 'at_risk_high_value', 'lapsed'))),
    ('customer_360', 'non_negative', 'monetary', (SELECT count(*) FROM check_rule))
) tests(table_name, check_name, column_name, failures)
