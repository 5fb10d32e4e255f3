SELECT customer_unique_id, r_score, f_score, m_score, rfm_segment FROM customer_rfm
