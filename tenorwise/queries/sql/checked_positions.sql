-- Every position with the first check that it fails.
-- uses: book, base_curves
SELECT *,
       CASE WHEN (kind IN ('bond', 'swap')) IS NOT TRUE THEN 'bad_kind'
            WHEN (maturity_years BETWEEN 0 AND 100 AND isfinite(maturity_years)) IS NOT TRUE
            THEN 'bad_maturity'
            WHEN (isfinite(notional) AND notional <> 0) IS NOT TRUE THEN 'bad_notional'
            WHEN isnan(coupon_rate) OR coupon_rate NOT BETWEEN -1 AND 1 THEN 'bad_coupon'
            WHEN payments_per_year NOT BETWEEN 1 AND 12 THEN 'bad_frequency'
            WHEN base_date IS NULL THEN 'no_curve'
            ELSE 'accepted' END AS status
FROM book
LEFT JOIN (SELECT DISTINCT curve_id, obs_date AS base_date FROM base_curves) USING (curve_id)
