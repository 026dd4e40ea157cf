-- uses: current_quotes
WITH tested AS (
    SELECT *, list(yield_pct) OVER (
        PARTITION BY curve_id, tenor ORDER BY obs_date
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS nearby
    FROM current_quotes WHERE status = 'quoted'
), centred AS (
    SELECT *, list_median(nearby) AS median_pct FROM tested WHERE len(nearby) = 11
)
SELECT curve_id, tenor, obs_date, yield_pct, median_pct,
       list_median([abs(near - median_pct) FOR near IN nearby]) AS mad_pct,
       yield_pct - median_pct AS deviation_pct
FROM centred
WHERE abs(deviation_pct) > greatest(0.15, 5 * mad_pct) + 1e-9
