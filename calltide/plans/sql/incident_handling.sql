-- needs: incident_mentions, scored_versions
SELECT incident_id, agent_id, count(*) AS n_calls,
    count(*) FILTER (rating >= 9) AS n_well, count(*) FILTER (rating >= 5 AND rating < 9) AS n_adequate,
    count(*) FILTER (rating < 5) AS n_badly, count(*) FILTER (rating IS NULL) AS n_unrated,
    avg(trajectory) AS mean_trajectory
FROM incident_mentions JOIN (
    SELECT source = 'incident' AS is_incident, call_id, trajectory,
        list_avg([points FOR points IN [nps, ncr] IF points BETWEEN 1 AND 10]) AS rating
    FROM scored_versions
    WHERE source IN ('calls', 'incident')
) USING (is_incident, call_id)
GROUP BY ALL
