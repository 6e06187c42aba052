-- Without a transformer, the base word weights are rolled out.
-- needs: scores_by_artifact, model_choices, chunk_predictions
SELECT call_id, (SELECT coalesce(max(model_version), 0) + 1 FROM model_versions) AS new_version,
    base.average_score AS new_score, base.num_chunks,
    coalesce(n_failed, 0) AS n_failed, coalesce(n_flipped, 0) AS n_flipped,
    model_version AS restored_version, restored.average_score AS restored_score
FROM (FROM scores_by_artifact WHERE artifact = 'base') AS base
JOIN (FROM scores_by_artifact JOIN model_choices USING (artifact) WHERE request = 'latest') AS restored
    USING (call_id, digest)
LEFT JOIN (
    SELECT digest, count(*) FILTER (a.failed) AS n_failed, count(*) FILTER (a.label != b.label) AS n_flipped
    FROM chunk_predictions AS a JOIN chunk_predictions AS b USING (digest, width, chunk_index)
    WHERE width = 500 AND a.artifact = 'base' AND b.in_service
    GROUP BY digest
) USING (digest)
