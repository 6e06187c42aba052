-- needs: incident_keywords, scored_calls
WITH latest AS (
    SELECT member_number, call_id AS latest_call_id, fcr, last_polarity
    FROM scored_calls
    WHERE datetime_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_number ORDER BY datetime_stamp DESC, call_id DESC) = 1
)
SELECT incident_id, member_number, count(*) AS n_incident_calls, min(datetime_stamp) AS first_call_at,
    latest_call_id, last_polarity
FROM incident_keywords JOIN latest USING (member_number)
WHERE datetime_stamp IS NOT NULL AND (fcr = 0 OR last_polarity < 0)
GROUP BY ALL
