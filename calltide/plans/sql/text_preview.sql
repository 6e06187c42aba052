SELECT call_id, left(summary, 200) || '...' AS preview, length(summary)::INT AS n_chars FROM calls
