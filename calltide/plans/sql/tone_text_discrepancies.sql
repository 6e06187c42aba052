-- needs: usable_signals, scored_calls
WITH tones AS (
    SELECT call_id, count(*) AS n_signals,
        round(avg((2 * confidence - 1) * CASE tone WHEN 'POSITIVE' THEN 1 WHEN 'NEGATIVE' THEN -1 ELSE 0 END), 9)
            AS tone_polarity
    FROM usable_signals
    GROUP BY call_id
)
SELECT tones.*, average_polarity, CASE WHEN tone_polarity < 0 THEN 'tone' ELSE 'text' END AS negative_side
FROM tones JOIN scored_calls USING (call_id)
WHERE least(tone_polarity, average_polarity) <= -0.2 AND greatest(tone_polarity, average_polarity) >= 0.2
