-- needs: flagged_calls
SELECT call_id, threshold, anomaly_score, 1 - 2 * anomaly_flag AS prediction, anomaly_flag FROM flagged_calls
