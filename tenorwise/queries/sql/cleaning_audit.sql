-- uses: clean_yield_curves
WITH
raw AS (SELECT curve_id, obs_date, count(yield_pct) AS quoted FROM current_quotes GROUP BY ALL),
clean AS (SELECT curve_id, obs_date, count_if(filled) AS fills FROM clean_yield_curves GROUP BY ALL)
SELECT curve_id, count(*) AS raw_dates, count(*) FILTER (quoted < 7) AS sparse_dates,
       count(*) FILTER (quoted >= 7 AND fills IS NULL) AS incomplete_dates,
       count(fills) AS clean_dates, coalesce(sum(fills), 0)::BIGINT AS filled_values
FROM raw LEFT JOIN clean USING (curve_id, obs_date)
GROUP BY ALL
