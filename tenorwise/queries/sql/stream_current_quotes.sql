-- uses: quote_versions
SELECT * FROM quote_versions
QUALIFY row_number() OVER (
    PARTITION BY curve_id, tenor, obs_date ORDER BY published_at DESC, quote_id DESC) = 1
