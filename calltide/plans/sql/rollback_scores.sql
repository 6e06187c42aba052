-- needs: scores_by_artifact
SELECT call_id, average_score, first_chunk_score, last_chunk_score, num_chunks
FROM scores_by_artifact JOIN model_choices USING (artifact)
WHERE request = 'previous'
