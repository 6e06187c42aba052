-- needs: flagged_versions
SELECT datetime_stamp::DATE AS call_date, app_tag, count(*) AS n_calls, sum(anomaly_flag)::BIGINT AS n_anomalies,
    count(*) FILTER (is_masked) AS n_masked, avg(average_score) AS mean_score
FROM flagged_versions
WHERE source = 'delivered'
GROUP BY ALL
