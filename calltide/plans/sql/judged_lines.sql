-- Each delivered line with its parsed object and the reason, if any, to reject it.
WITH parsed AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM landing_lines
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN list_bool_or([
            (doc ->> name) IS NOT NULL
                AND (json_type(doc, name) NOT LIKE '%BIGINT' OR try_cast(doc ->> name AS BIGINT) IS NULL)
            FOR name IN ['CallId', 'AgentId']
        ] || [
            (doc ->> name) IS NOT NULL
                AND (json_type(doc, name) NOT LIKE '%BIGINT' OR try_cast(doc ->> name AS INT) IS NULL)
            FOR name IN ['FCR', 'NPS', 'NCR']
        ] || [
            (doc ->> name) IS NOT NULL AND json_type(doc, name) != 'VARCHAR'
            FOR name IN ['MemberNumber', 'Theme', 'AppTag', 'Summary']
        ]) OR (doc ->> 'DatetimeStamp') IS DISTINCT FROM
            strftime(try_cast(doc ->> 'DatetimeStamp' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
            THEN 'bad_type'
        WHEN (doc ->> 'CallId') IS NULL THEN 'no_id'
    END AS reason
FROM parsed
