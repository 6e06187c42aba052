-- needs: scored_calls
SELECT call_id, agent_id, datetime_stamp, nps, ncr, average_polarity FROM scored_calls WHERE is_masked
