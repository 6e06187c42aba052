-- needs: scored_versions
SELECT call_id, average_score, first_chunk_score, last_chunk_score, num_chunks
FROM scored_versions
WHERE source = 'calls'
