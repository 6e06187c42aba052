-- The artifact that serves each way of asking for a model, and its version unless the base stands in.
WITH active AS (
    SELECT list(model_version ORDER BY model_version DESC) AS numbers
    FROM model_versions WHERE stage IN ('Production', 'Staging', 'None')
),
requests AS (
    SELECT 'latest' AS request, numbers[1] AS wanted FROM active
    UNION ALL SELECT 'previous', numbers[2] FROM active
    UNION ALL SELECT 'oldest', min(model_version) FROM model_versions
    UNION ALL SELECT 'unknown', max(model_version) + 1 FROM model_versions
)
SELECT request, wanted, model_version, coalesce(artifact, 'base') AS artifact
FROM requests
LEFT JOIN (FROM model_versions SEMI JOIN model_weights USING (artifact)) ON model_version = wanted
