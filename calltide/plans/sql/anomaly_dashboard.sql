-- needs: flagged_calls
SELECT CASE grouping(agent_id, call_hour, app_tag) WHEN 3 THEN 'agent' WHEN 5 THEN 'hour' WHEN 6 THEN 'topic' ELSE 'all'
    END AS dimension,
    agent_id, call_hour, app_tag, count(*) AS n_calls, sum(anomaly_flag)::BIGINT AS n_anomalies,
    avg(anomaly_flag) AS anomaly_rate, avg(average_score) AS mean_score, avg(average_polarity) AS mean_polarity
FROM flagged_calls
GROUP BY GROUPING SETS ((agent_id), (call_hour), (app_tag), ())
