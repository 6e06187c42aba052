-- needs: flagged_calls
WITH worst AS (
    SELECT digest, width, chunk_index AS worst_index, chunk AS worst_chunk, round(polarity, 9) AS worst_polarity
    FROM chunk_predictions JOIN text_chunks USING (digest, width, chunk_index)
    WHERE in_service
    QUALIFY row_number() OVER (PARTITION BY digest, width ORDER BY worst_polarity, chunk_index) = 1
)
SELECT call_id, anomaly_score, datetime_stamp, member_number, app_tag, nps, ncr, agent_name, team,
    worst_index, worst_chunk, worst_polarity
FROM flagged_calls LEFT JOIN agents USING (agent_id) LEFT JOIN worst USING (digest, width)
WHERE anomaly_flag = 1
