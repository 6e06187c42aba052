-- Calls from every source, judged against the threshold of the call table.
-- needs: forest_paths
WITH isolated AS (
    SELECT source, call_id,
        avg(depth + CASE WHEN node_rows <= 2 THEN node_rows - 1
            ELSE 2 * (ln(node_rows - 1) + 0.5772156649) - 2 * (node_rows - 1) / node_rows
        END) AS mean_path,
        round(pow(2, -mean_path / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)), 9) AS isolation_score
    FROM forest_paths
    WHERE is_leaf
    GROUP BY source, call_id
)
SELECT *,
    quantile_cont(isolation_score, 0.99) FILTER (source = 'calls') OVER () AS threshold,
    threshold - isolation_score AS anomaly_score,
    (anomaly_score < -1e-15)::INT AS anomaly_flag
FROM scored_versions JOIN isolated USING (source, call_id)
