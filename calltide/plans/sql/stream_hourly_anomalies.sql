-- needs: flagged_calls
SELECT call_hour, count(*) AS n_calls, sum(anomaly_flag)::BIGINT AS n_anomalies, 100 * n_anomalies / n_calls AS pct,
    avg(average_score) AS mean_score
FROM flagged_calls
WHERE datetime_stamp <= loaded_at AND loaded_at < call_hour + INTERVAL 5 HOURS
GROUP BY call_hour
