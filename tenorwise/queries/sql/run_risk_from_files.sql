-- uses: load_quote_files as current_quotes, scenario_totals
SELECT * FROM scenario_totals
