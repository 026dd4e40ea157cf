-- Every version of every position, with the instants between which it stood within position_id.
WITH versions AS (
    SELECT *, 'upsert' AS change_type FROM positions
    UNION ALL BY NAME
    SELECT * FROM position_changes WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY position_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT * REPLACE ({'id': position_id, 'since': changed_at, 'until': until} AS position_id)
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY position_id ORDER BY changed_at NULLS FIRST)
                AS until FROM versions)
WHERE change_type = 'upsert'
