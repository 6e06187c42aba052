-- needs: scored_calls
SELECT call_id, loaded_at, average_score, first_chunk_score, last_chunk_score, num_chunks FROM scored_calls
