WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY call_id) AS n_responses
    FROM (SELECT DISTINCT * FROM surveys)
    WHERE coalesce(fcr, 0) IN (0, 1) AND coalesce(nps, 1) BETWEEN 1 AND 10 AND coalesce(ncr, 1) BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY submitted_at DESC, response_id DESC) = 1
)
SELECT call_id, coalesce(winners.fcr, calls.fcr) AS fcr, coalesce(winners.nps, calls.nps) AS nps,
    coalesce(winners.ncr, calls.ncr) AS ncr, response_id, coalesce(n_responses, 0) AS n_responses
FROM calls LEFT JOIN winners USING (call_id)
