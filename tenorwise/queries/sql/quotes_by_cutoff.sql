-- The quotes standing at each of cutoffs, as curves whose ids start with the cut-off's date.
-- uses: quote_versions
SELECT cutoff || curve_id AS curve_id, tenor, obs_date, yield_pct
FROM quote_versions AS v JOIN cutoffs ON epoch_us(published_at) < epoch_us(cutoff)
QUALIFY row_number() OVER (
    PARTITION BY cutoff, v.curve_id, tenor, obs_date ORDER BY published_at DESC, quote_id DESC) = 1
