-- The book before and after the changes, told apart within position_id.
-- uses: merge_position_changes
SELECT * REPLACE ({'id': position_id, 'is_new': false} AS position_id) FROM positions
UNION ALL BY NAME
SELECT * REPLACE ({'id': position_id, 'is_new': true} AS position_id) FROM merge_position_changes
