-- needs: latest_updates
SELECT call_id, outcome, update_id, member_number, agent_id, theme, app_tag, summary, fcr, nps, ncr,
    datetime_stamp, channel, lang
FROM (
    SELECT *, 'kept' AS outcome FROM calls ANTI JOIN latest_updates USING (call_id)
    UNION ALL BY NAME
    SELECT *, CASE WHEN call_id IN (SELECT call_id FROM calls) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM latest_updates
)
