-- needs: flagged_calls
WITH wanted AS (
    SELECT source, call_id,
        unnest(['app_tag', 'nps', 'ncr', 'average_score', 'first_chunk_score', 'last_chunk_score']) AS moved_by
    FROM flagged_calls
    WHERE anomaly_flag = 1
)
SELECT call_id, moved_by AS feature, count(credit) AS n_splits,
    coalesce(sum(credit) / sum(sum(credit)) OVER (PARTITION BY call_id), 0) AS credit_share
FROM wanted LEFT JOIN forest_paths USING (source, call_id, moved_by)
GROUP BY call_id, moved_by
