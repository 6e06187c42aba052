-- needs: usable_signals
SELECT call_id, min(seq_no) AS first_seq_no, count(*) AS n_signals, list(signal_at ORDER BY seq_no)[3] AS alert_at,
    avg(confidence) AS mean_confidence
FROM (
    SELECT *, seq_no - row_number() OVER (PARTITION BY call_id ORDER BY seq_no) AS run
    FROM usable_signals
    WHERE tone = 'NEGATIVE' AND confidence >= 0.9
)
GROUP BY call_id, run
HAVING count(*) >= 3
