-- needs: scored_calls
WITH whole AS (
    SELECT call_id, coalesce(sum(weight), 0)::DOUBLE AS z
    FROM (SELECT call_id, artifact, lower(unnest(regexp_extract_all(summary, '[A-Za-z]+'))) AS token FROM scored_calls)
    LEFT JOIN model_weights USING (artifact, token)
    GROUP BY call_id
    HAVING count(*) <= 512
)
SELECT call_id,
    CASE WHEN z >= 0 THEN 'POSITIVE' WHEN z < 0 THEN 'NEGATIVE' END AS label,
    coalesce(1 / (1 + exp(-abs(z) / 1000)), average_score) AS score,
    z IS NULL AS used_fallback
FROM scored_calls LEFT JOIN whole USING (call_id)
