-- uses: price_trades_as_of, tenor_spans
WITH trades AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(traded_at))::DATE AS trade_date,
           coalesce(payments_per_year, 2) AS m
    FROM bond_trades SEMI JOIN price_trades_as_of USING (trade_id)
    WHERE isfinite(price_pct) AND price_pct > 0
), aged AS (
    SELECT *, greatest(maturity_years - (obs_date - trade_date) / 365.25::DOUBLE, 0) AS years,
           floor(years * m)::INT AS n
    FROM trades JOIN (SELECT DISTINCT curve_id, obs_date FROM clean_yield_curves) USING (curve_id)
    WHERE obs_date >= trade_date
), yields AS (
    SELECT trade_id, obs_date, sum((1 + (years - knot) * slope) * yield_pct) / 100 AS ytm
    FROM aged JOIN tenor_spans ON years >= from_years AND years < to_years
    JOIN clean_yield_curves USING (curve_id, obs_date, tenor)
    GROUP BY ALL
), totals AS (
    SELECT portfolio_id, curve_id, obs_date, count(*) FILTER (n > 0) AS open_count,
           sum(notional * coalesce(list_sum([(coupon_rate / m + (t = n)::INT) / pow(1 + ytm / m, t)
                                             FOR t IN range(1, n + 1)]), 0)) AS market_value,
           sum(notional * coupon_rate / m * (floor(maturity_years * m) - n)) AS coupon_income,
           coupon_income + sum(notional * ((n = 0)::INT - price_pct / 100)) AS cash_balance
    FROM aged JOIN yields USING (trade_id, obs_date)
    GROUP BY portfolio_id, curve_id, obs_date
)
SELECT *, market_value + cash_balance AS total_pnl,
       total_pnl - lag(total_pnl, 1, 0) OVER (PARTITION BY portfolio_id, curve_id ORDER BY obs_date)
           AS day_pnl
FROM totals
