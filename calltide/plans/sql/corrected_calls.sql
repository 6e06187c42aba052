-- The scored calls once the change feed has been applied.
-- needs: scored_versions
SELECT * FROM scored_versions
WHERE source = 'updates' OR source = 'calls' AND call_id NOT IN (SELECT call_id FROM call_updates)
