-- needs: metric_values, flag_anomalies
SELECT dimension, app_tag, call_hour, metric, anomaly_flag,
    count(*) AS n_values, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT 'topic' AS dimension, * EXCLUDE (call_hour) FROM metric_values
    UNION ALL BY NAME SELECT 'hour' AS dimension, * EXCLUDE (app_tag) FROM metric_values WHERE call_hour IS NOT NULL
)
JOIN flag_anomalies USING (call_id)
GROUP BY ALL
