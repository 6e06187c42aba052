-- needs: scored_calls
SELECT call_id, app_tag, nps, ncr, average_score, first_chunk_score, last_chunk_score, num_chunks,
    average_polarity, first_polarity, last_polarity, trajectory
FROM scored_calls
