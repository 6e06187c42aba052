-- needs: flagged_calls
SELECT call_hour, anomaly_flag, count(*) AS n_calls, 100 * count(*) / sum(count(*)) OVER (PARTITION BY call_hour) AS pct
FROM flagged_calls
WHERE call_hour IS NOT NULL
GROUP BY call_hour, anomaly_flag
