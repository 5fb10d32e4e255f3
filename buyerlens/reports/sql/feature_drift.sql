WITH observed AS (
    SELECT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS number,
           unnest(['recency_days', 'frequency', 'monetary']) AS feature_name,
           unnest([recency_days, frequency, monetary]) AS amount
    FROM rfm_monthly_snapshots
), samples AS (
    SELECT snapshot_date, number, feature_name, list(amount ORDER BY amount) AS amounts FROM observed GROUP BY ALL
), bins AS (
    SELECT this.snapshot_date, this.feature_name, baseline.snapshot_date AS baseline_date,
           if(bin = 0, '-inf'::DOUBLE, baseline.amounts[(bin * len(baseline.amounts) + 9) // 10]) AS low,
           if(bin = 9, 'inf'::DOUBLE, baseline.amounts[((bin + 1) * len(baseline.amounts) + 9) // 10]) AS high,
           greatest(len([x FOR x IN this.amounts IF low < x AND x <= high]) / len(this.amounts), 0.0001) AS p,
           greatest(len([x FOR x IN baseline.amounts IF low < x AND x <= high]) / len(baseline.amounts), 0.0001) AS q
    FROM samples this
    JOIN (SELECT *, unnest(range(10)) AS bin FROM samples) baseline
        ON baseline.feature_name = this.feature_name AND baseline.number = this.number - 1
)
SELECT snapshot_date, feature_name, baseline_date, sum((p - q) * ln(p / q)) AS psi FROM bins GROUP BY ALL
