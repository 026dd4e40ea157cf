-- uses: severe_shifts as moves, repriced
SELECT 'calibrate_scenarios' AS result, curve_id, NULL::BIGINT AS portfolio_id, move AS item,
       count(*) AS row_count, sum(shift_bps) AS total
FROM moves GROUP BY ALL
UNION ALL
SELECT 'key_scenario_attribution', curve_id, portfolio_id, move,
       count(DISTINCT [instrument]), sum(total_pnl) / 1000
FROM repriced JOIN valued USING (position_id, portfolio_id, curve_id)
WHERE move IN ('1|3-sigma', '1|-3-sigma', '2|Historical +Extreme') GROUP BY ALL
UNION ALL
SELECT 'tenor_history', curve_id, NULL, tenor, count(*), sum(yield_pct)
FROM clean_yield_curves WHERE tenor IN ('3M', '10Y') GROUP BY ALL
