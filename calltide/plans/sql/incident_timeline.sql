-- needs: incident_mentions
WITH timed AS (
    SELECT *, date_trunc('hour', datetime_stamp) AS call_hour,
        datetime_stamp = min(datetime_stamp) OVER (PARTITION BY incident_id, member_number) AS is_first
    FROM incident_mentions
    WHERE NOT is_incident AND datetime_stamp IS NOT NULL
),
hourly AS (
    SELECT incident_id, began_at, call_hour, count(*) AS n_calls,
        count(DISTINCT member_number) FILTER (is_first) AS n_new_members
    FROM timed
    GROUP BY ALL
)
SELECT * EXCLUDE (began_at),
    (sum(n_calls) OVER so_far)::BIGINT AS total_calls, (sum(n_new_members) OVER so_far)::BIGINT AS total_members,
    date_diff('hour', began_at, call_hour) AS hours_since_start
FROM hourly
WINDOW so_far AS (PARTITION BY incident_id ORDER BY call_hour)
