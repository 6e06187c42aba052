-- needs: corrected_calls
WITH figures AS (
    SELECT call_hour, app_tag, count(*) AS n_calls, count(*) FILTER (is_negative) AS n_negative,
        avg(average_score) AS mean_score
    FROM corrected_calls
    WHERE call_hour IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM scored_versions AS named SEMI JOIN call_updates USING (call_id)
    WHERE source IN ('calls', 'updates')
        AND named.call_hour = figures.call_hour AND named.app_tag IS NOT DISTINCT FROM figures.app_tag
) AS refreshed
FROM figures
