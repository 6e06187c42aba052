SELECT loaded_at, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE calls))::INT AS n_columns,
    count(*) FILTER (summary IS NULL) AS n_null,
    count(*) FILTER (regexp_full_match(summary, '[ \t\n\v\f\r]*')) AS n_blank,
    max(length(summary))::INT AS max_chars, n_null > 0 AS warned
FROM calls
GROUP BY loaded_at
