-- Calls from every source, one row per source and call.
-- needs: latest_updates, ingest_call_files
SELECT 'calls' AS source, * FROM calls
UNION ALL BY NAME SELECT 'incident' AS source, * FROM incident_calls
UNION ALL BY NAME SELECT 'updates' AS source, * FROM latest_updates
UNION ALL BY NAME (
    SELECT 'delivered' AS source, ingest_call_files.*
    FROM ingest_call_files JOIN landing_lines USING (file_name, line_no)
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
