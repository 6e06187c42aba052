-- The scored calls with their corrections, ratings and signals, built afresh from all that came before each cut-off.
-- needs: text_scores, usable_signals
WITH runs (run_no, cut_off) AS (VALUES (1, TIMESTAMP '2025-05-08'), (2, TIMESTAMP 'infinity')),
versions AS (
    SELECT * FROM (SELECT *, loaded_at AS received_at FROM calls UNION ALL BY NAME FROM call_updates)
    JOIN runs ON received_at < cut_off
    QUALIFY row_number() OVER (PARTITION BY run_no, call_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
),
winners AS (
    SELECT * FROM surveys JOIN runs ON received_at < cut_off
    WHERE coalesce(fcr, 0) IN (0, 1) AND coalesce(nps, 1) BETWEEN 1 AND 10 AND coalesce(ncr, 1) BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY run_no, call_id ORDER BY submitted_at DESC, response_id DESC) = 1
),
signals AS (
    SELECT run_no, call_id, count(*) AS n_negative FROM usable_signals JOIN runs ON received_at < cut_off
    WHERE tone = 'NEGATIVE'
    GROUP BY ALL
)
SELECT run_no, call_id, agent_id, app_tag, date_trunc('hour', datetime_stamp) AS call_hour, response_id,
    coalesce(winners.nps, versions.nps) AS nps, coalesce(winners.ncr, versions.ncr) AS ncr,
    coalesce(n_negative, 0) AS n_negative, average_score, first_chunk_score, last_chunk_score, average_polarity
FROM versions LEFT JOIN winners USING (run_no, call_id) LEFT JOIN signals USING (run_no, call_id)
JOIN text_scores ON digest = md5(coalesce(summary, '')) AND width = 500 AND in_service
