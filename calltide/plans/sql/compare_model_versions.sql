-- needs: scores_by_artifact, scored_calls
WITH by_chunk AS (
    SELECT other.artifact,
        count(*) AS n_chunks,
        count(*) FILTER (other.label = 'NEGATIVE') AS n_negative,
        count(*) FILTER (other.label != serving.label) AS n_flipped
    FROM scored_calls
    JOIN chunk_predictions AS serving USING (digest, width, artifact)
    JOIN chunk_predictions AS other USING (digest, width, chunk_index)
    GROUP BY ALL
),
by_call AS (
    SELECT other.artifact,
        avg(other.average_score) AS mean_score,
        avg(abs(other.average_score - scored_calls.average_score)) AS mean_shift
    FROM scored_calls JOIN scores_by_artifact AS other USING (call_id)
    GROUP BY ALL
),
versions AS (
    SELECT model_version, artifact AS named,
        model_version IS NOT DISTINCT FROM (SELECT wanted FROM model_choices WHERE request = 'latest') AS is_current,
        artifact NOT IN (SELECT artifact FROM model_weights) AS used_base
    FROM model_versions
)
SELECT model_version, is_current, used_base, coalesce(n_chunks, 0) AS n_chunks, coalesce(n_negative, 0) AS n_negative,
    coalesce(n_flipped, 0) AS n_flipped, mean_score, mean_shift
FROM by_call LEFT JOIN by_chunk USING (artifact)
RIGHT JOIN versions ON artifact = CASE WHEN used_base THEN 'base' ELSE named END
