-- The winning update of each call in the change feed.
SELECT * FROM call_updates QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY updated_at DESC, update_id DESC) = 1
