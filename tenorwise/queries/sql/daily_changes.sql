-- uses: scaler
SELECT curve_id, obs_date, tenor, change_pct, scale, (change_pct - mean) / scale AS z
FROM model_input JOIN scaler USING (curve_id, tenor)
