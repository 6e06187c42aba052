-- needs: metric_values, flagged_calls
SELECT metric, anomaly_flag, count(*) AS n_values, min(value) AS min_value, q[1] AS q1, q[2] AS median_value,
    q[3] AS q3, max(value) AS max_value, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY anomaly_flag, metric) AS q,
        value BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM metric_values JOIN (SELECT call_id, anomaly_flag FROM flagged_calls) USING (call_id)
)
GROUP BY anomaly_flag, metric, q
