-- All columns but feature_generated_at, which is the time of the run.
SELECT customer_unique_id, customer_city, customer_state, customer_zip_code_prefix,
       recency_days, frequency, monetary, first_order_ts, last_order_ts, r_score, f_score, m_score, rfm_segment,
       review_count, avg_review_score, low_score_ratio, comment_ratio, avg_comment_length,
       avg_basket_size, avg_item_price, total_freight, freight_to_price_ratio,
       avg_installments, max_installments, credit_card_share, boleto_share, voucher_share, debit_card_share
FROM customer_rfm
NATURAL LEFT JOIN latest_profile
NATURAL LEFT JOIN customer_review_features
NATURAL LEFT JOIN customer_basket_payment_features
