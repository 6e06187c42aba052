WITH mentions AS (
    SELECT DISTINCT call_id, call_date,
        unnest([lower(words[i] || ' ' || words[i + 1]) FOR i IN range(1, len(words))]) AS phrase
    FROM (SELECT *, datetime_stamp::DATE AS call_date, regexp_extract_all(summary, '[A-Za-z]+') AS words FROM calls)
    WHERE call_date IS NOT NULL
),
counts AS (
    SELECT call_date, phrase, count(*) AS n_calls,
        (sum(count(*)) OVER (PARTITION BY phrase ORDER BY call_date) - count(*))::BIGINT AS n_earlier
    FROM mentions
    GROUP BY call_date, phrase
)
SELECT call_date, phrase,
    (row_number() OVER by_surge)::INT AS place,
    n_calls, n_earlier, n_calls / (n_earlier + 1) AS surge
FROM counts
WHERE n_calls >= 3 AND call_date > (SELECT min(datetime_stamp)::DATE FROM calls)
WINDOW by_surge AS (PARTITION BY call_date ORDER BY n_calls / (n_earlier + 1) DESC, n_calls DESC, phrase)
QUALIFY place <= 20
