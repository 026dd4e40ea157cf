-- Each curve's move over the week after each event.
-- uses: clean_yield_curves
SELECT curve_id, struct_pack(event_label, event_date) AS move, tenor,
       100 * (arg_max(yield_pct, obs_date) FILTER (obs_date >= event_date)
              - arg_max(yield_pct, obs_date) FILTER (obs_date < event_date)) AS shift_bps
FROM clean_yield_curves JOIN market_events ON obs_date <= event_date + 7
GROUP BY ALL
HAVING shift_bps IS NOT NULL
