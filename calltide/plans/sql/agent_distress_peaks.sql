-- needs: usable_signals
SELECT agent_id, signal_at::DATE AS signal_date, count(*) AS n_negative, max(pressure) AS peak_load,
    first(signal_at ORDER BY pressure DESC, signal_at) AS peak_at
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY agent_id ORDER BY epoch_us(signal_at) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW
    ) AS pressure
    FROM usable_signals
    WHERE tone = 'NEGATIVE' AND agent_id IS NOT NULL
)
GROUP BY ALL
