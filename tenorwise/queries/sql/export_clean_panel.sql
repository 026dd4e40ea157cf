-- uses: load_quote_files as current_quotes, clean_yield_curves as long_yields, side_by_side
SELECT * EXCLUDE (quoted_count) FROM side_by_side
