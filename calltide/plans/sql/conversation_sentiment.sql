-- needs: text_scores
SELECT call_id, speaker_scope, n_turns, average_score, first_chunk_score, last_chunk_score, num_chunks,
    average_polarity, trajectory
FROM conversation_texts JOIN text_scores ON digest = md5(coalesce(text, '')) AND width = 500 AND in_service
