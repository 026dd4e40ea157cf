-- uses: quote_versions
WITH candidates AS (SELECT * FROM quote_versions WHERE tenor = '10Y' AND status = 'quoted')
SELECT trade_id, quote_id, published_at, yield_pct
FROM bond_trades AS t LEFT JOIN candidates AS q
  ON t.curve_id = q.curve_id AND published_at BETWEEN traded_at - INTERVAL 24 HOUR AND traded_at
QUALIFY row_number() OVER (
    PARTITION BY trade_id ORDER BY obs_date DESC, published_at DESC, quote_id DESC) = 1
