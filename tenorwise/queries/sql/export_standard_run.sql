-- uses: load_quote_files as current_quotes, standard_book_pnl
SELECT export, curve_id, count(*) AS row_count
FROM (SELECT 'clean_yield_curve' AS export, curve_id FROM clean_yield_curves WHERE tenor = '1M'
      UNION ALL SELECT 'yield_changes', curve_id FROM plain_changes WHERE tenor = '1M'
      UNION ALL SELECT 'pca_scores', curve_id FROM factor_scores WHERE pc = 1
      UNION ALL SELECT 'pca_loadings', curve_id FROM fit_curve_factors WHERE tenor = '1M'
      UNION ALL SELECT 'shock_summary', curve_id FROM shock_summary
      UNION ALL SELECT 'scenario_yield_shifts', curve_id FROM calibrate_scenarios WHERE tenor = '1M'
      UNION ALL SELECT 'base_curve', curve_id FROM base_curves
      UNION ALL SELECT 'portfolio_base', curve_id FROM valued
      UNION ALL SELECT 'scenario_pnl', curve_id FROM standard_book_pnl)
GROUP BY ALL
