-- needs: scored_versions
SELECT call_id, update_id, updated_at, app_tag, nps, average_score, first_chunk_score, last_chunk_score, num_chunks
FROM scored_versions
WHERE source = 'updates'
