SELECT call_id, member_number, lead(call_id) OVER in_order AS next_call_id,
    (epoch_us(lead(datetime_stamp) OVER in_order) - epoch_us(datetime_stamp)) // 1000000 AS gap_seconds,
    coalesce(app_tag = lead(app_tag) OVER in_order, false) AS same_topic, coalesce(fcr = 1, false) AS claimed_resolved
FROM calls
WHERE member_number IS NOT NULL AND datetime_stamp IS NOT NULL
WINDOW in_order AS (PARTITION BY member_number ORDER BY datetime_stamp, call_id)
QUALIFY lead(datetime_stamp) OVER in_order <= datetime_stamp + INTERVAL 72 HOURS
