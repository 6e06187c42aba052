-- needs: flagged_calls
SELECT member_number, count(*) FILTER (anomaly_flag = 1) AS n_anomalies, count(*) AS n_calls,
    max(datetime_stamp) FILTER (anomaly_flag = 1) AS last_anomaly_at, min(anomaly_score) AS worst_score
FROM flagged_calls
WHERE member_number IS NOT NULL
GROUP BY member_number
HAVING n_anomalies > 0
