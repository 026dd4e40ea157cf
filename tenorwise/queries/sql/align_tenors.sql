-- uses: current_quotes as long_yields, side_by_side
SELECT * FROM side_by_side
