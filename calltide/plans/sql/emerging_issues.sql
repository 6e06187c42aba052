-- needs: scored_calls
WITH counts AS (
    SELECT app_tag, call_hour, count(*) AS n_negative
    FROM scored_calls
    WHERE is_negative AND call_hour IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT *, (
        SELECT coalesce(sum(n_negative), 0) / 4 FROM counts AS earlier
        WHERE earlier.app_tag IS NOT DISTINCT FROM counts.app_tag
            AND date_diff('hour', earlier.call_hour, counts.call_hour) BETWEEN 1 AND 4
    ) AS baseline
    FROM counts
)
SELECT *, n_negative >= 2 AND n_negative >= 2 * baseline AS is_emerging FROM levels
