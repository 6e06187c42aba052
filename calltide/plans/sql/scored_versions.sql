-- Calls from every source with the current model's scores.
-- needs: call_versions, text_scores
SELECT *,
    date_trunc('hour', datetime_stamp) AS call_hour,
    coalesce(average_polarity < 0, false) AS is_negative,
    coalesce((nps IN (9, 10) OR ncr IN (9, 10)) AND average_polarity <= -0.2, false) AS is_masked
FROM call_versions JOIN text_scores ON digest = md5(coalesce(summary, '')) AND width = 500 AND in_service
