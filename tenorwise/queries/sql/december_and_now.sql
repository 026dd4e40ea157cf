-- The cut-off of the stored run, and one that lets in everything.
SELECT unnest([DATE '2024-12-01', DATE '9999-12-31']) AS cutoff
