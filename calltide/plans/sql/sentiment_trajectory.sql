-- needs: scored_calls
SELECT call_id, average_polarity, first_polarity, last_polarity, trajectory, is_negative FROM scored_calls
