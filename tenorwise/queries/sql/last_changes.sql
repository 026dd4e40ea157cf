-- Each position's last upsert or delete.
SELECT * FROM position_changes
WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY changed_at DESC, change_id DESC) = 1
