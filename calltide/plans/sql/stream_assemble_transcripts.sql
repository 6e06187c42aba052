SELECT call_id,
    coalesce(string_agg(coalesce(speaker, 'unknown') || ': ' || nullif(utterance, ''), chr(10) ORDER BY turn_no), '')
        AS transcript,
    count(*) AS n_turns, max(turn_no) - min(turn_no) + 1 - count(*) AS n_missing,
    min(spoken_at) AS started_at, max(spoken_at) AS ended_at
FROM (SELECT DISTINCT * FROM call_turns)
GROUP BY call_id
