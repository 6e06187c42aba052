-- needs: calls_by_run, flagged_calls
WITH RECURSIVE walk AS (
    SELECT run_no, call_id, tree_no, node_no, 0 AS depth
    FROM (SELECT run_no, call_id, 1 AS node_no FROM calls_by_run) JOIN detector_nodes USING (node_no)
    UNION ALL
    SELECT run_no, call_id, tree_no, 2 * node_no + (coalesce(CASE feature
        WHEN 'nps' THEN nps
        WHEN 'ncr' THEN ncr
        WHEN 'average_score' THEN average_score
        WHEN 'first_chunk_score' THEN first_chunk_score
        WHEN 'last_chunk_score' THEN last_chunk_score
        ELSE (feature = 'app_tag=' || app_tag)::DOUBLE
    END, fill_value) > split_at)::INT, depth + 1
    FROM walk JOIN detector_nodes USING (tree_no, node_no) JOIN calls_by_run USING (run_no, call_id)
    WHERE feature != 'leaf'
),
isolated AS (
    SELECT run_no, call_id,
        round(pow(2, -avg(depth + CASE WHEN node_rows <= 2 THEN node_rows - 1
            ELSE 2 * (ln(node_rows - 1) + 0.5772156649) - 2 * (node_rows - 1) / node_rows
        END) / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)), 9)
            > (SELECT max(threshold) FROM flagged_calls) + 1e-15 AS is_anomaly
    FROM walk JOIN detector_nodes USING (tree_no, node_no)
    WHERE feature = 'leaf'
    GROUP BY run_no, call_id
)
SELECT run_no,
    CASE grouping(agent_id, call_hour, app_tag) WHEN 3 THEN 'agent' WHEN 5 THEN 'hour' WHEN 6 THEN 'topic' ELSE 'all'
    END AS dimension,
    agent_id, call_hour, app_tag, count(*) AS n_calls, count(*) FILTER (is_anomaly) AS n_anomalies,
    count(*) FILTER ((nps IN (9, 10) OR ncr IN (9, 10)) AND average_polarity <= -0.2) AS n_masked,
    count(response_id) AS n_surveyed, sum(n_negative)::BIGINT AS n_negative_signals, avg(average_score) AS mean_score
FROM calls_by_run JOIN isolated USING (run_no, call_id)
GROUP BY run_no, GROUPING SETS ((agent_id), (call_hour), (app_tag), ())
