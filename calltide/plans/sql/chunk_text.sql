-- needs: text_chunks
SELECT call_id, chunk_index, chunk FROM calls JOIN text_chunks ON digest = md5(summary) AND width = 500
