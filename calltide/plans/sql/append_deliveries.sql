SELECT call_id, app_tag, nps, channel, loaded_at, update_id
FROM (FROM incident_calls UNION ALL BY NAME FROM calls UNION ALL BY NAME FROM call_updates)
