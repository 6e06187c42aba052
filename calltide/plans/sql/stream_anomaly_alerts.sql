-- needs: flagged_calls
SELECT call_id, reason, agent_id, app_tag, datetime_stamp, isolation_score, average_polarity
FROM (
    SELECT *, 'anomaly' AS reason FROM flagged_calls WHERE anomaly_flag = 1
    UNION ALL SELECT *, 'masked_distress' FROM flagged_calls WHERE is_masked
)
