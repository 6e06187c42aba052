-- needs: flagged_calls, incident_keywords
WITH verdicts AS (
    SELECT at_load, call_id,
        isolation_score > quantile_cont(isolation_score, 0.99) OVER (PARTITION BY at_load) + 1e-15 AS forest,
        is_masked AS masked,
        is_negative AND call_hour IS NOT NULL
            AND count(*) FILTER (is_negative) OVER own_hour
                >= greatest(2, 2 * count(*) FILTER (is_negative) OVER hours_before / 4) AS emerging
    FROM flagged_calls JOIN (SELECT DISTINCT loaded_at AS at_load FROM calls) ON loaded_at <= at_load
    WINDOW own_hour AS (PARTITION BY at_load, app_tag, call_hour), hours_before AS (
        PARTITION BY at_load, app_tag ORDER BY call_hour
        RANGE BETWEEN INTERVAL 4 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
),
detections AS (
    SELECT incident_id, detector, at_load AS detected_at, count(*) AS n_known, count(*) FILTER (raised) AS n_raised
    FROM (UNPIVOT verdicts ON forest, masked, emerging INTO NAME detector VALUE raised)
    JOIN incident_keywords USING (call_id)
    GROUP BY incident_id, detector, at_load
    HAVING n_raised > 0
    QUALIFY row_number() OVER (PARTITION BY incident_id, detector ORDER BY at_load) = 1
)
SELECT incident_id, detector, first_loaded_at, detected_at, n_known, n_raised,
    date_diff('microsecond', began_at, detected_at) / 3600e6 AS delay_hours
FROM (SELECT *, unnest(['forest', 'masked', 'emerging']) AS detector FROM incidents)
LEFT JOIN detections USING (incident_id, detector)
LEFT JOIN (
    SELECT incident_id, min(loaded_at) AS first_loaded_at FROM incident_keywords JOIN calls USING (call_id) GROUP BY ALL
) USING (incident_id)
