-- Every clean date as a base curve of its own, whose id starts with that date.
-- uses: clean_yield_curves
SELECT * REPLACE (obs_date || curve_id AS curve_id) FROM clean_yield_curves
