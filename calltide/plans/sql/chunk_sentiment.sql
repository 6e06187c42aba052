-- needs: chunk_predictions
SELECT call_id, chunk_index, label, score
FROM calls JOIN chunk_predictions ON digest = md5(summary) AND width = 500 AND in_service
