-- The incidents that each ordinary or planted call mentions.
-- needs: inject_incident
SELECT incident_id, began_at, is_incident, call_id, member_number, agent_id, datetime_stamp
FROM (SELECT *, lower(summary) AS text FROM inject_incident)
JOIN incidents ON list_bool_and([contains(text, lower(word)) FOR word IN keywords IF word != ''])
