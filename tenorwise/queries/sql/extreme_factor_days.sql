-- uses: factor_scores
WITH extremes AS (
    SELECT curve_id, pc, side,
           row_number() OVER (PARTITION BY curve_id, pc, side
                              ORDER BY if(side = 'up', -score, score), obs_date)::INT AS place,
           obs_date, score
    FROM (SELECT *, unnest(['up', 'down']) AS side FROM factor_scores)
    QUALIFY place <= 5
)
SELECT *, (SELECT event_label FROM market_events WHERE abs(event_date - obs_date) <= 3
           ORDER BY abs(event_date - obs_date), event_date, event_label LIMIT 1) AS event_label
FROM extremes
