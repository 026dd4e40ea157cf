-- The statement that stands in for holdings, once on the curves of each cut-off.
SELECT * REPLACE (unnest((SELECT list(cutoff) FROM cutoffs)) || curve_id AS curve_id) FROM holdings
