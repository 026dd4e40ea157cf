SELECT series_id, published_at AS silent_from,
       lead(published_at) OVER (PARTITION BY series_id ORDER BY published_at) AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 3.6e9 AS silent_hours
FROM (SELECT DISTINCT series_id, published_at FROM yield_quotes)
QUALIFY silent_hours > 84
