-- The call table under the weights of every artifact.
-- needs: text_scores
SELECT call_id, digest, artifact, average_score, first_chunk_score, last_chunk_score, num_chunks
FROM calls JOIN text_scores ON digest = md5(coalesce(summary, '')) AND width = 500
