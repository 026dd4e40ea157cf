-- uses: plain_changes
WITH RECURSIVE numbered AS (
    SELECT curve_id, tenor, obs_date, 100 * change_pct AS x, row_number() OVER history AS step,
           stddev_samp(100 * change_pct) OVER (history ROWS 59 PRECEDING) AS deviation
    FROM plain_changes
    WINDOW history AS (PARTITION BY curve_id, tenor ORDER BY obs_date)
), faded AS (
    SELECT *, x * x AS variance FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, 0.94 * variance + 0.06 * n.x * n.x
    FROM faded AS f
    JOIN numbered AS n ON n.curve_id = f.curve_id AND n.tenor = f.tenor AND n.step = f.step + 1
)
SELECT curve_id, tenor, obs_date, CASE WHEN step >= 60 THEN deviation END AS window_vol_bps,
       sqrt(variance) AS weighted_vol_bps
FROM faded
