-- needs: scored_calls, incident_keywords
WITH RECURSIVE negative AS (SELECT call_id, member_number, datetime_stamp FROM scored_calls WHERE is_negative),
mentions AS (SELECT incident_id, call_id FROM incident_keywords SEMI JOIN negative USING (call_id)),
links AS (
    SELECT one.call_id, other.call_id AS linked_id
    FROM negative AS one JOIN negative AS other USING (member_number)
    WHERE abs(epoch_us(one.datetime_stamp) - epoch_us(other.datetime_stamp)) <= 86400000000
    UNION
    SELECT one.call_id, other.call_id FROM mentions AS one JOIN mentions AS other USING (incident_id)
),
reached AS (
    SELECT call_id, call_id AS origin FROM negative ANTI JOIN (FROM links WHERE linked_id < call_id) USING (call_id)
    UNION
    SELECT linked_id, origin FROM reached JOIN links USING (call_id)
)
SELECT call_id, case_id, count(*) OVER (PARTITION BY case_id) AS case_calls,
    count(DISTINCT member_number) OVER (PARTITION BY case_id) AS case_members
FROM negative JOIN (SELECT call_id, min(origin) AS case_id FROM reached GROUP BY call_id) USING (call_id)
