-- Each trade with a coupon, as a bond on the last of trade_curves before its UTC date.
-- uses: clean_yield_curves
WITH trades AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(traded_at))::DATE AS trade_date
    FROM bond_trades WHERE coupon_rate IS NOT NULL
), dates AS (
    SELECT DISTINCT curve_id, obs_date FROM clean_yield_curves
)
SELECT t.* REPLACE (d.obs_date || t.curve_id AS curve_id), trade_id AS position_id, 'bond' AS kind
FROM trades AS t ASOF LEFT JOIN dates AS d ON t.curve_id = d.curve_id AND trade_date > d.obs_date
