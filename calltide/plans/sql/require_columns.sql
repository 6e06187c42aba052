WITH present AS (
    SELECT 'calls' AS table_name, list(column_name) AS names FROM (DESCRIBE calls)
    UNION ALL SELECT 'incident_calls', list(column_name) FROM (DESCRIBE incident_calls)
    UNION ALL SELECT 'surveys', list(column_name) FROM (DESCRIBE surveys)
)
SELECT table_name, unnest(missing) AS missing_column, generate_subscripts(missing, 1)::INT AS missing_no
FROM (
    SELECT table_name, [
        name FOR name IN ['summary', 'nps', 'NCR', 'channel', 'average_score'] IF NOT list_contains(names, name)
    ] AS missing
    FROM present
)
