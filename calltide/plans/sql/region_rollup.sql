-- needs: flagged_calls
SELECT grouping(site_region, lang, channel)::INT AS rolled_up, site_region, lang, channel, count(*) AS n_calls,
    sum(anomaly_flag)::BIGINT AS n_anomalies, count(*) FILTER (is_negative) AS n_negative,
    avg(average_score) AS mean_score
FROM flagged_calls LEFT JOIN agents USING (agent_id)
GROUP BY CUBE (site_region, lang, channel)
