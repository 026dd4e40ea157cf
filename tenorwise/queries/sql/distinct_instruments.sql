SELECT portfolio_id, instrument,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY min(position_id)) AS place,
       min(position_id) AS first_position_id, count(*) AS position_count
FROM positions
WHERE instrument IS NOT NULL
GROUP BY portfolio_id, instrument
