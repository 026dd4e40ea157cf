-- uses: quote_versions
SELECT curve_id, tenor, to_timestamp(floor(epoch(published_at) / 3600) * 3600) AS hour_start,
       count(*) AS quote_count, first(yield_pct ORDER BY published_at, quote_id) AS open_pct,
       max(yield_pct) AS high_pct, min(yield_pct) AS low_pct,
       last(yield_pct ORDER BY published_at, quote_id) AS close_pct
FROM quote_versions
WHERE status = 'quoted' AND obs_date = make_timestamp(epoch_us(published_at))::DATE
GROUP BY ALL
