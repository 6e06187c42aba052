SELECT call_id, nullif(member_number, '') AS member_number, agent_id, nullif(theme, '') AS theme,
    nullif(app_tag, '') AS app_tag, nullif(summary, '') AS summary, fcr, nps, ncr, datetime_stamp
FROM calls
