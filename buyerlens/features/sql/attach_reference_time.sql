SELECT *, (SELECT ref_ts FROM reference_time) AS ref_ts FROM rfm_measures
