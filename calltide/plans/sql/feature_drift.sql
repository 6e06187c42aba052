-- needs: metric_values
WITH dated AS (
    SELECT metric, call_hour::DATE AS call_date, round(value, 9) AS value FROM metric_values WHERE call_hour IS NOT NULL
),
counted AS (
    SELECT days.call_date, days.metric, value,
        count(*) FILTER (dated.call_date = days.call_date) AS own,
        count(*) FILTER (dated.call_date < days.call_date) AS earlier
    FROM (SELECT DISTINCT metric, call_date FROM dated) AS days
    JOIN dated ON dated.metric = days.metric AND dated.call_date <= days.call_date
    GROUP BY ALL
),
gaps AS (
    SELECT *, abs(
        sum(own) OVER up_to / sum(own) OVER whole - sum(earlier) OVER up_to / nullif(sum(earlier) OVER whole, 0)
    ) AS gap
    FROM counted
    WINDOW whole AS (PARTITION BY call_date, metric), up_to AS (PARTITION BY call_date, metric ORDER BY value)
)
SELECT call_date, metric, sum(own)::BIGINT AS n_values, sum(earlier)::BIGINT AS n_earlier, max(gap) AS distance
FROM gaps
GROUP BY ALL
