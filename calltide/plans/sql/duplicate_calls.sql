SELECT call_id, first(call_id) OVER (same ORDER BY loaded_at, call_id) AS kept_call_id, count(*) OVER same AS n_logged,
    call_id != kept_call_id AS is_extra, member_number, datetime_stamp, loaded_at
FROM calls
WHERE datetime_stamp IS NOT NULL
WINDOW same AS (PARTITION BY member_number, agent_id, datetime_stamp, summary)
QUALIFY n_logged > 1
