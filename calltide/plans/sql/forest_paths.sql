-- Every node that each call passes in each stored tree, with the move that led to it.
-- needs: scored_versions
WITH RECURSIVE walk AS (
    SELECT source, call_id, tree_no, node_no, feature, split_at, fill_value, node_rows,
        0 AS depth, NULL::VARCHAR AS moved_by, 0::DOUBLE AS credit
    FROM (SELECT source, call_id, 1 AS node_no FROM scored_versions) JOIN detector_nodes USING (node_no)
    UNION ALL
    SELECT source, call_id, child.tree_no, child.node_no, child.feature, child.split_at, child.fill_value,
        child.node_rows, depth + 1, split_part(parent.feature, '=', 1), ln(parent.node_rows / child.node_rows)
    FROM (
        SELECT walk.*, 2 * node_no + (coalesce(CASE feature
            WHEN 'nps' THEN nps
            WHEN 'ncr' THEN ncr
            WHEN 'average_score' THEN average_score
            WHEN 'first_chunk_score' THEN first_chunk_score
            WHEN 'last_chunk_score' THEN last_chunk_score
            ELSE (feature = 'app_tag=' || app_tag)::DOUBLE
        END, fill_value) > split_at)::INT AS child_no
        FROM walk JOIN scored_versions USING (source, call_id)
        WHERE feature != 'leaf'
    ) AS parent
    JOIN detector_nodes AS child ON child.tree_no = parent.tree_no AND child.node_no = child_no
)
SELECT source, call_id, feature = 'leaf' AS is_leaf, node_rows, depth, moved_by, credit FROM walk
