-- needs: scored_calls
SELECT call_id, app_tag, nps, ncr, average_score, first_chunk_score, last_chunk_score FROM scored_calls
