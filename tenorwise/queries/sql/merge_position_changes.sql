-- uses: last_changes
SELECT *, NULL::BIGINT AS last_change_id FROM positions ANTI JOIN last_changes USING (position_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at), change_id AS last_change_id
FROM last_changes WHERE change_type = 'upsert'
