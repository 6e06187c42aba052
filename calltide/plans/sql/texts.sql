-- Every distinct text that gets chunked, under its digest and chunk width. Null counts as empty.
-- needs: call_versions, conversation_texts
SELECT DISTINCT md5(coalesce(text, '')) AS digest, width, coalesce(text, '') AS text
FROM (
    SELECT summary AS text, 500 AS width FROM call_versions
    UNION ALL SELECT summary, 500 FROM call_updates
    UNION ALL SELECT text, 500 FROM conversation_texts
    UNION ALL SELECT remark, 100 FROM surveys
)
