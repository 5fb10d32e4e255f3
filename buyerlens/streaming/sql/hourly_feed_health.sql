SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) - count(order_id) AS null_keys, count(*) - count(exported_at) AS null_export_times,
       count(*) FILTER (order_status NOT IN
           ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
       ) AS unknown_statuses,
       count(*) FILTER (delay > 86400) AS late_rows, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(exported_at)) / 1e6 AS delay FROM typed_updates)
GROUP BY ALL
