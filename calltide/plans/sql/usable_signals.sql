SELECT DISTINCT * FROM sentiment_signals
WHERE tone IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL') AND confidence BETWEEN 0 AND 1
