-- needs: incident_mentions
SELECT incident_id, call_id, member_number, agent_id, datetime_stamp FROM incident_mentions WHERE NOT is_incident
