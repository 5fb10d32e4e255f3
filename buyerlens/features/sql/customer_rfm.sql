SELECT measures.*, recency_days, r_score, least(frequency, 3) AS f_score, m_score,
       CASE WHEN r_score < 3 THEN if(m_score < 3, 'lapsed', 'at_risk_high_value')
            WHEN f_score > 1 THEN 'loyal'
            ELSE if(m_score < 3, 'recent', 'new_high_value') END AS rfm_segment
FROM rfm_measures measures
JOIN recency_score recency ON recency.customer_unique_id IS NOT DISTINCT FROM measures.customer_unique_id
JOIN monetary_score spend ON spend.customer_unique_id IS NOT DISTINCT FROM measures.customer_unique_id
