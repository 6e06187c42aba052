-- The joined utterances of each call, for each side of the conversation.
SELECT call_id, speaker_scope, count(said) AS n_turns, string_agg(said, ' ' ORDER BY turn_no) AS text
FROM (
    SELECT *, CASE WHEN speaker_scope IN ('all', speaker) THEN nullif(utterance, '') END AS said
    FROM (SELECT *, unnest(['all', 'member', 'agent']) AS speaker_scope FROM (SELECT DISTINCT * FROM call_turns))
)
GROUP BY ALL
