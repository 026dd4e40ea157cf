-- uses: tenor_history, events_in_range, loadings_report, explained_variance, curve_fan
-- uses: pnl_grid, key_scenario_attribution
SELECT report, curve_id, count(*) AS row_count
FROM (SELECT 'tenor_history' AS report, curve_id FROM tenor_history
      UNION ALL SELECT 'events_in_range', curve_id FROM events_in_range
      UNION ALL SELECT 'loadings_report', curve_id FROM loadings_report
      UNION ALL SELECT 'explained_variance', curve_id FROM explained_variance
      UNION ALL SELECT 'curve_fan', curve_id FROM curve_fan
      UNION ALL SELECT 'pnl_grid', curve_id FROM pnl_grid
      UNION ALL SELECT 'key_scenario_attribution', curve_id FROM key_scenario_attribution)
GROUP BY ALL
