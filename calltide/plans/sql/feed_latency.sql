WITH arrivals AS (
    SELECT 'calls' AS feed, datetime_stamp AS happened, loaded_at AS arrived FROM calls
    UNION ALL SELECT 'surveys', submitted_at, received_at FROM (SELECT DISTINCT * FROM surveys)
    UNION ALL SELECT 'sentiment_signals', signal_at, received_at FROM (SELECT DISTINCT * FROM sentiment_signals)
    UNION ALL SELECT 'call_turns', spoken_at, received_at FROM (SELECT DISTINCT * FROM call_turns)
)
SELECT feed, happened::DATE AS event_date, count(*) AS n_rows, count(*) FILTER (delay > 14400) AS n_late,
    quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM (SELECT *, (epoch_us(arrived) - epoch_us(happened)) / 1e6 AS delay FROM arrivals WHERE happened IS NOT NULL)
GROUP BY ALL
