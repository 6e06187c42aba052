-- needs: metric_values, flag_anomalies
SELECT metric, anomaly_flag, count(*) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM metric_values JOIN flag_anomalies USING (call_id)
GROUP BY ALL
