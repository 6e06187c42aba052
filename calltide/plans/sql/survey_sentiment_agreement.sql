-- needs: scored_calls
SELECT app_tag, rating, count(*) AS n_calls,
    count(*) FILTER (points >= 9 AND average_polarity <= -0.2) AS n_masked,
    count(*) FILTER (points <= 4 AND average_polarity >= 0.2) AS n_harsh,
    CASE WHEN count(*) >= 3 THEN nullif(round(corr(points, average_polarity), 9), 'NaN') END AS corr_average,
    CASE WHEN count(*) >= 3 THEN nullif(round(corr(points, last_polarity), 9), 'NaN') END AS corr_last
FROM (UNPIVOT scored_calls ON nps, ncr INTO NAME rating VALUE points)
WHERE points BETWEEN 1 AND 10 AND average_polarity IS NOT NULL
GROUP BY ALL
