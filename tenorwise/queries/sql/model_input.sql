-- The changes that the model is fitted on, unless another statement stands in.
-- uses: plain_changes
SELECT * FROM plain_changes
