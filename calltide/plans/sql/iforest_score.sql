-- needs: flagged_calls
SELECT call_id, mean_path, isolation_score FROM flagged_calls
