WITH arrivals AS (
    SELECT 'call_updates' AS feed, received_at, call_id, update_id AS id FROM call_updates
    UNION ALL SELECT 'sentiment_signals', received_at, call_id, seq_no FROM sentiment_signals
    UNION ALL SELECT 'surveys', received_at, call_id, response_id FROM surveys
),
cycles AS (
    SELECT feed, time_bucket(INTERVAL 4 HOURS, received_at) AS cycle_start,
        CASE WHEN cycle_start < '2025-05-08' THEN 1 ELSE 2 END AS run_no,
        count(*) AS n_received, count(DISTINCT (call_id, id)) AS n_loaded, count(DISTINCT call_id) AS n_calls
    FROM arrivals
    GROUP BY ALL
)
SELECT *, (sum(n_loaded) OVER (PARTITION BY feed ORDER BY cycle_start))::BIGINT AS total_loaded FROM cycles
