WITH RECURSIVE segments AS (
    SELECT unnest(['loyal', 'new_high_value', 'recent', 'at_risk_high_value', 'lapsed']) AS name
), pooled AS (
    SELECT origin.name AS origin, target.name AS target,
           (SELECT coalesce(sum(customer_count), 0) FROM segment_migration
            WHERE from_segment = origin.name AND to_segment = target.name) AS moves
    FROM segments origin, segments target
), chances AS (
    SELECT origin, target,
           coalesce(moves / nullif(sum(moves) OVER (PARTITION BY origin), 0), (origin = target)::INT) AS chance
    FROM pooled
), projection(months_ahead, rfm_segment, expected_customers) AS (
    SELECT 0::BIGINT, name,
           (SELECT count(*) FROM rfm_monthly_snapshots
            WHERE rfm_segment = name AND snapshot_date = (SELECT max(snapshot_date) FROM rfm_monthly_snapshots))::DOUBLE
    FROM segments
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM projection JOIN chances ON origin = rfm_segment
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM projection
