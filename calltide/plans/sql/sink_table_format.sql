-- needs: score_calls, rollback_scores
SELECT job, call_id, 'orc' AS stored_format, member_number, nps, datetime_stamp, length(summary)::INT AS n_chars,
    average_score, num_chunks
FROM (
    SELECT unnest(['score_calls', 'stream_ingest_score']) AS job, * FROM score_calls
    UNION ALL SELECT 'rollback_scores', * FROM rollback_scores
)
JOIN calls USING (call_id)
