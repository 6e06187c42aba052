-- needs: judged_lines
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY reason, doc ->> 'CallId' ORDER BY landed_at, file_name, line_no) AS sending
    FROM judged_lines
)
SELECT file_name,
    count(*) AS n_lines,
    count(*) FILTER (reason IS NULL) AS n_accepted,
    count(*) FILTER (reason = 'malformed') AS n_malformed,
    count(*) FILTER (reason = 'bad_type') AS n_bad_type,
    count(*) FILTER (reason = 'no_id') AS n_no_id,
    count(*) FILTER (reason IS NULL AND sending > 1) AS n_resent,
    list_sort([
        name FOR name IN list_distinct(flatten(list(CASE WHEN reason IS NULL THEN json_keys(doc) ELSE [] END)))
        IF name NOT IN (
            'CallId', 'MemberNumber', 'AgentId', 'Theme', 'AppTag', 'Summary', 'FCR', 'NPS', 'NCR', 'DatetimeStamp'
        )
    ]) AS extra_fields
FROM numbered
GROUP BY file_name
