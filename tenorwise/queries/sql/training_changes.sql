-- The changes that the saved model is trained on.
-- uses: plain_changes
SELECT * FROM plain_changes WHERE obs_date < DATE '2024-10-01'
