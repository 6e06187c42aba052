SELECT theme, slot, count(*) AS n_calls, 100 * count(*) / sum(count(*)) OVER (PARTITION BY theme) AS pct,
    slot >= '08:00' AND slot < '20:00' AS in_hours
FROM (SELECT theme, strftime(time_bucket(INTERVAL 30 MINUTES, datetime_stamp), '%H:%M') AS slot FROM calls)
WHERE slot IS NOT NULL
GROUP BY theme, slot
