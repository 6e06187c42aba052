-- needs: judged_lines
SELECT file_name, line_no,
    try_cast(doc ->> 'CallId' AS BIGINT) AS call_id,
    doc ->> 'MemberNumber' AS member_number,
    try_cast(doc ->> 'AgentId' AS BIGINT) AS agent_id,
    doc ->> 'Theme' AS theme,
    doc ->> 'AppTag' AS app_tag,
    doc ->> 'Summary' AS summary,
    try_cast(doc ->> 'FCR' AS INT) AS fcr,
    try_cast(doc ->> 'NPS' AS INT) AS nps,
    try_cast(doc ->> 'NCR' AS INT) AS ncr,
    try_cast(doc ->> 'DatetimeStamp' AS TIMESTAMP) AS datetime_stamp
FROM judged_lines
WHERE reason IS NULL
