-- needs: text_scores
SELECT DISTINCT response_id, call_id, average_score, first_chunk_score, last_chunk_score, num_chunks, average_polarity
FROM surveys JOIN text_scores ON digest = md5(coalesce(remark, '')) AND width = 100 AND in_service
