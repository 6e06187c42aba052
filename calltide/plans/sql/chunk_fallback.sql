-- needs: chunk_predictions
SELECT call_id,
    count(*) AS num_chunks,
    count(*) FILTER (failed) AS n_failed,
    min(chunk_index) FILTER (failed) AS first_failed_index,
    avg(score) AS average_score,
    avg(score) FILTER (NOT failed) AS clean_score
FROM calls JOIN chunk_predictions ON digest = md5(summary) AND width = 500 AND in_service
GROUP BY call_id
HAVING bool_or(failed)
