-- The share of each tenor in each accepted position's yield.
-- uses: checked_positions, tenor_spans
SELECT position_id, curve_id, tenor, 1 + (maturity_years - knot) * slope AS weight
FROM checked_positions
JOIN tenor_spans ON maturity_years >= from_years AND maturity_years < to_years
WHERE status = 'accepted'
