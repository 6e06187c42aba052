-- One row per call and metric that has a value.
-- needs: scored_calls
UNPIVOT (
    SELECT call_id, app_tag, call_hour, nps::DOUBLE AS nps, ncr::DOUBLE AS ncr,
        average_score, first_chunk_score, last_chunk_score
    FROM scored_calls
) ON nps, ncr, average_score, first_chunk_score, last_chunk_score INTO NAME metric VALUE value
