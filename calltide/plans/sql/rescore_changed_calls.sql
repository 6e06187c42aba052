-- needs: corrected_calls
SELECT call_id,
    CASE WHEN calls.call_id IS NULL THEN 'new'
        WHEN calls.summary IS DISTINCT FROM corrected_calls.summary THEN 'rescored'
        ELSE 'kept'
    END AS outcome,
    average_score, first_chunk_score, last_chunk_score, num_chunks
FROM corrected_calls LEFT JOIN calls USING (call_id)
