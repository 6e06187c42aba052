SELECT false AS is_incident, * FROM calls UNION ALL BY NAME SELECT true AS is_incident, * FROM incident_calls
