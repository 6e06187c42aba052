SELECT 'calls' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE calls))::INT AS n_columns FROM calls
UNION ALL SELECT 'call_updates', count(*), (SELECT count(*) FROM (DESCRIBE call_updates))::INT FROM call_updates
UNION ALL SELECT 'landing_lines', count(*), (SELECT count(*) FROM (DESCRIBE landing_lines))::INT FROM landing_lines
UNION ALL SELECT 'surveys', count(*), (SELECT count(*) FROM (DESCRIBE surveys))::INT FROM surveys
UNION ALL SELECT 'call_turns', count(*), (SELECT count(*) FROM (DESCRIBE call_turns))::INT FROM call_turns
UNION ALL SELECT 'sentiment_signals', count(*), (SELECT count(*) FROM (DESCRIBE sentiment_signals))::INT
FROM sentiment_signals
