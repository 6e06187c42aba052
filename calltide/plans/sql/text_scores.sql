-- Every text's summary under the weights of every artifact.
-- needs: texts, chunk_predictions
SELECT digest, width, artifact,
    artifact = (SELECT artifact FROM model_choices WHERE request = 'latest') AS in_service,
    coalesce(avg(score ORDER BY chunk_index), 0) AS average_score,
    arg_min(score, chunk_index) AS first_chunk_score,
    arg_max(score, chunk_index) AS last_chunk_score,
    count(score) AS num_chunks,
    round(avg(polarity), 9) + 0 AS average_polarity,
    round(arg_min(polarity, chunk_index), 9) AS first_polarity,
    round(arg_max(polarity, chunk_index), 9) AS last_polarity,
    last_polarity - first_polarity AS trajectory
FROM (SELECT digest, width, unnest((SELECT list(DISTINCT artifact) FROM model_weights)) AS artifact FROM texts)
LEFT JOIN chunk_predictions USING (digest, width, artifact)
GROUP BY digest, width, artifact
