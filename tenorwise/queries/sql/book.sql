-- The positions that are valued, unless another statement stands in.
SELECT * FROM positions
