-- needs: select_features
WITH filled AS (
    SELECT call_id, coalesce(COLUMNS('^(nps|ncr|.*score)$'), median(COLUMNS('^(nps|ncr|.*score)$')) OVER ()) AS '\1'
    FROM select_features
)
SELECT call_id, coalesce(
    (COLUMNS('^(nps|ncr|.*score)$') - avg(COLUMNS('^(nps|ncr|.*score)$')) OVER ())
        / nullif(stddev_pop(COLUMNS('^(nps|ncr|.*score)$')) OVER (), 0),
    0
) AS '\1_z'
FROM filled
