-- needs: scored_calls
SELECT DISTINCT response_id, call_id, agent_id, surveys.nps, surveys.ncr, submitted_at, average_polarity
FROM surveys JOIN scored_calls USING (call_id)
WHERE (surveys.nps IN (9, 10) OR surveys.ncr IN (9, 10)) AND average_polarity <= -0.2
    AND submitted_at BETWEEN datetime_stamp AND datetime_stamp + INTERVAL 24 HOURS
