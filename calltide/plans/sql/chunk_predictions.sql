-- Every chunk under the weights of every artifact.
-- needs: text_chunks, model_choices
WITH tokenized AS (SELECT *, regexp_extract_all(chunk, '[A-Za-z]+') AS tokens FROM text_chunks),
sums AS (
    SELECT digest, width, chunk_index, artifact, sum(weight)::DOUBLE AS z
    FROM (SELECT digest, width, chunk_index, lower(unnest(tokens)) AS token FROM tokenized)
    JOIN model_weights USING (token)
    GROUP BY ALL
)
SELECT digest, width, chunk_index, artifact,
    artifact = (SELECT artifact FROM model_choices WHERE request = 'latest') AS in_service,
    n_tokens NOT BETWEEN 1 AND 512 AS failed,
    CASE WHEN failed THEN 'NEUTRAL' WHEN coalesce(z, 0) >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS label,
    CASE WHEN failed THEN 0.5 ELSE 1 / (1 + exp(-abs(coalesce(z, 0)) / 1000)) END AS score,
    CASE label WHEN 'NEGATIVE' THEN 1 - 2 * score ELSE 2 * score - 1 END AS polarity
FROM (
    SELECT digest, width, chunk_index, len(tokens) AS n_tokens,
        unnest((SELECT list(DISTINCT artifact) FROM model_weights)) AS artifact
    FROM tokenized
)
LEFT JOIN sums USING (digest, width, chunk_index, artifact)
