-- needs: flagged_versions
SELECT call_id, isolation_score, threshold, 1 - 2 * anomaly_flag AS prediction
FROM flagged_versions
WHERE source = 'calls'
