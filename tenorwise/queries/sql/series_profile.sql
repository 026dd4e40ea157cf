-- uses: current_quotes
SELECT series_id, curve_id, tenor,
       (SELECT count(*) FROM yield_quotes AS q WHERE q.series_id = m.series_id) AS message_rows,
       count(obs_date) AS date_count,
       count(*) FILTER (status = 'missing') AS missing_count,
       count(*) FILTER (status = 'junk') AS junk_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM series_manifest AS m JOIN tenors USING (tenor) LEFT JOIN current_quotes USING (curve_id, tenor)
GROUP BY series_id, curve_id, tenor
