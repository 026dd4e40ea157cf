-- Every daily change as a move, and again as the factors rebuild it.
-- uses: factor_residuals
SELECT curve_id, {'day': obs_date, 'is_model': is_model} AS move, tenor,
       if(is_model, fitted_bps, change_bps) AS shift_bps
FROM (SELECT *, unnest([false, true]) AS is_model FROM factor_residuals)
