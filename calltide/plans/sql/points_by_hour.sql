-- needs: metric_values, flagged_calls
SELECT call_id, metric, call_hour, datetime_stamp, value AS metric_value, anomaly_flag
FROM metric_values JOIN flagged_calls USING (call_id, call_hour)
