SELECT customer_unique_id, last_order_ts, ref_ts::DATE - last_order_ts::DATE AS recency_days FROM attach_reference_time
