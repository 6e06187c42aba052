-- needs: flagged_calls
SELECT call_id, (row_number() OVER (ORDER BY datetime_stamp DESC, call_id))::INT AS recency,
    datetime_stamp, member_number, agent_id, app_tag, anomaly_score, left(summary, 200) || '...' AS preview
FROM flagged_calls
WHERE anomaly_flag = 1 AND datetime_stamp IS NOT NULL
QUALIFY recency <= 20
