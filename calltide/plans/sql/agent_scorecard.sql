-- needs: flagged_calls
WITH cards AS (
    SELECT agent_id, team, count(call_id) AS n_calls, count(*) FILTER (anomaly_flag = 1) AS n_anomalies,
        avg(fcr) FILTER (fcr IN (0, 1)) AS fcr_rate,
        avg(nps) FILTER (nps BETWEEN 1 AND 10) AS mean_nps,
        avg(ncr) FILTER (ncr BETWEEN 1 AND 10) AS mean_ncr,
        avg(trajectory) AS mean_trajectory
    FROM agents LEFT JOIN flagged_calls USING (agent_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN team IS NOT NULL AND mean_ncr IS NOT NULL THEN (
    SELECT 1 + count(*) FROM cards AS other WHERE other.team = cards.team AND other.mean_ncr > cards.mean_ncr
) END::INT AS team_rank
FROM cards
