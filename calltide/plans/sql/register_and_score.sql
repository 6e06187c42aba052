-- needs: scores_by_artifact
SELECT call_id, (SELECT coalesce(max(model_version), 0) + 1 FROM model_versions) AS model_version,
    average_score, first_chunk_score, last_chunk_score, num_chunks
FROM scores_by_artifact
WHERE artifact = 'base'
