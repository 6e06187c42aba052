-- needs: upsert_calls
SELECT call_id, IF(outcome IS NULL, 'no_call', 'no_text') AS reason, count(turn_no) AS n_turns,
    count(seq_no) AS n_signals, count(response_id) AS n_responses,
    count(*) FILTER (tone = 'NEGATIVE' AND confidence BETWEEN 0 AND 1) AS n_negative_signals,
    min(nps) FILTER (nps BETWEEN 1 AND 10) AS lowest_nps, min(received_at) AS first_seen_at
FROM (FROM call_turns UNION BY NAME FROM sentiment_signals UNION BY NAME FROM surveys)
LEFT JOIN (SELECT call_id, outcome, summary FROM upsert_calls) USING (call_id)
WHERE call_id IS NOT NULL AND regexp_full_match(coalesce(summary, ''), '[ \t-\r]*')
GROUP BY call_id, outcome
