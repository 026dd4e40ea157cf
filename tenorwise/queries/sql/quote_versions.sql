-- The dated messages of series that feed a tenor of the grid.
-- uses: typed_messages
SELECT curve_id, tenor, obs_date, quote_id, yield_pct, status, published_at
FROM typed_messages JOIN series_manifest USING (series_id) JOIN tenors USING (tenor)
WHERE obs_date IS NOT NULL
