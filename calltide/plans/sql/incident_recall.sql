-- needs: flagged_versions
WITH verdicts AS (
    SELECT source = 'incident' AS is_incident,
        isolation_score > quantile_cont(isolation_score, 0.99) OVER () + 1e-15 AS forest,
        is_masked AS masked,
        is_negative AND call_hour IS NOT NULL
            AND count(*) FILTER (is_negative) OVER own_hour
                >= greatest(2, 2 * count(*) FILTER (is_negative) OVER hours_before / 4) AS emerging
    FROM flagged_versions
    WHERE source IN ('calls', 'incident')
    WINDOW own_hour AS (PARTITION BY app_tag, call_hour), hours_before AS (
        PARTITION BY app_tag ORDER BY call_hour RANGE BETWEEN INTERVAL 4 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT detector,
    count(*) FILTER (raised AND is_incident) AS true_pos,
    count(*) FILTER (raised AND NOT is_incident) AS false_pos,
    count(*) FILTER (NOT raised AND is_incident) AS false_neg,
    count(*) FILTER (NOT raised AND NOT is_incident) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM (UNPIVOT verdicts ON forest, masked, emerging INTO NAME detector VALUE raised)
GROUP BY detector
