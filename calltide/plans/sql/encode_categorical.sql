WITH attributes AS (
    SELECT call_id, 'app_tag' AS name, app_tag AS category FROM calls
    UNION ALL SELECT call_id, 'channel', channel FROM calls
),
fitted AS (
    SELECT name, list(category ORDER BY category) AS categories, first(category ORDER BY n DESC, category) AS mode
    FROM (SELECT name, category, count(*) AS n FROM attributes WHERE category IS NOT NULL GROUP BY ALL)
    GROUP BY name
),
encoded AS (
    SELECT call_id, name, coalesce([
        (known = coalesce(category, mode))::DOUBLE FOR known IN categories[1 + (len(categories) = 2)::INT:]
    ], []) AS vector
    FROM attributes LEFT JOIN fitted USING (name)
)
SELECT call_id, first(vector) FILTER (name = 'app_tag') AS app_tag_vector,
    first(vector) FILTER (name = 'channel') AS channel_vector
FROM encoded
GROUP BY call_id
