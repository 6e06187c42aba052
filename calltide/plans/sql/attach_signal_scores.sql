-- needs: usable_signals
SELECT call_id, count(seq_no) AS n_signals, count(*) FILTER (tone = 'NEGATIVE') AS n_negative,
    coalesce(avg(confidence), 0) AS average_confidence,
    arg_min(confidence, seq_no) AS first_confidence, arg_max(confidence, seq_no) AS last_confidence
FROM calls LEFT JOIN usable_signals USING (call_id)
GROUP BY call_id
