-- needs: model_choices
WITH phased AS (
    SELECT *, (5 * (row_number() OVER (PARTITION BY call_id ORDER BY turn_no) - 1)
        // count(*) OVER (PARTITION BY call_id))::INT AS phase
    FROM (SELECT DISTINCT * FROM call_turns)
),
classified AS (
    SELECT call_id, turn_no, speaker, phase, coalesce(sum(weight), 0)::DOUBLE AS z
    FROM (SELECT *, lower(unnest(regexp_extract_all(utterance, '[A-Za-z]+'))) AS token FROM phased)
    LEFT JOIN (FROM model_weights JOIN model_choices USING (artifact) WHERE request = 'latest') USING (token)
    WHERE speaker IN ('agent', 'member')
    GROUP BY ALL
    HAVING count(*) <= 512
)
SELECT theme, speaker, phase, count(*) AS n_turns, count(*) FILTER (z < 0) AS n_negative,
    round(avg(2 / (1 + exp(-z / 1000)) - 1), 9) AS mean_polarity
FROM classified JOIN calls USING (call_id)
GROUP BY ALL
