-- uses: typed_messages
SELECT quote_id, series_id, obs_date, value_text, published_at,
       CASE WHEN obs_date IS NULL THEN 'undated'
            WHEN curve_id IS NULL THEN 'unlisted_series'
            WHEN tenor_ord IS NULL THEN 'unknown_tenor'
            WHEN status = 'junk' THEN 'junk_value' END AS reason
FROM typed_messages LEFT JOIN series_manifest USING (series_id) LEFT JOIN tenors USING (tenor)
WHERE reason IS NOT NULL
