-- uses: quote_versions
WITH ordered AS (
    SELECT *, row_number() OVER history AS place,
           place > 1 AND yield_pct IS DISTINCT FROM lag(yield_pct) OVER history AS revised
    FROM quote_versions
    WINDOW history AS (PARTITION BY curve_id, tenor, obs_date ORDER BY published_at, quote_id)
)
SELECT curve_id, tenor, obs_date, count(*) AS version_count,
       count(*) FILTER (revised) AS revision_count,
       first(yield_pct ORDER BY place) AS first_yield_pct,
       last(yield_pct ORDER BY place) AS final_yield_pct,
       max(published_at) FILTER (revised) AS last_revised_at
FROM ordered
GROUP BY ALL
HAVING revision_count > 0
