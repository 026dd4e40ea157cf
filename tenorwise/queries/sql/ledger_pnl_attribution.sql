-- uses: price_trades_as_of, tenor_spans
WITH trades AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(traded_at))::DATE AS trade_date,
           coalesce(payments_per_year, 2) AS m
    FROM bond_trades SEMI JOIN price_trades_as_of USING (trade_id)
    WHERE isfinite(price_pct) AND price_pct > 0
), days AS MATERIALIZED (
    SELECT trade_id, portfolio_id, curve_id, obs_date, notional, coupon_rate, price_pct, m,
           lag(obs_date) OVER (PARTITION BY trade_id ORDER BY obs_date) AS marked,
           greatest(maturity_years - coalesce(marked - trade_date, 0) / 365.25::DOUBLE, 0) AS had,
           greatest(maturity_years - (obs_date - trade_date) / 365.25::DOUBLE, 0) AS has
    FROM trades JOIN (SELECT DISTINCT curve_id, obs_date FROM clean_yield_curves) USING (curve_id)
    WHERE obs_date >= trade_date
), steps AS (
    -- Step 0 is the last mark. Then the periods, the maturity and the curve become today's.
    SELECT trade_id, curve_id, days.obs_date AS today, step, coupon_rate, m,
           floor(if(step < 1, had, has) * m)::INT AS n, if(step < 2, had, has) AS years,
           if(step < 3, coalesce(marked, days.obs_date), days.obs_date) AS obs_date
    FROM (SELECT *, unnest(range(4)) AS step FROM days) AS days
), yields AS (
    SELECT trade_id, today, step, coupon_rate, m, n,
           sum((1 + (years - knot) * slope) * yield_pct) / 100 AS ytm
    FROM steps JOIN tenor_spans ON years >= from_years AND years < to_years
    JOIN clean_yield_curves USING (curve_id, obs_date, tenor)
    GROUP BY ALL
), prices AS (
    SELECT trade_id, today AS obs_date,
           list(coalesce(list_sum([(coupon_rate / m + (t = n)::INT) / pow(1 + ytm / m, t)
                                   FOR t IN range(1, n + 1)]), 1) ORDER BY step) AS p
    FROM yields
    GROUP BY trade_id, today
), causes AS (
    SELECT portfolio_id, curve_id, obs_date, count(*) FILTER (marked IS NULL) AS new_count,
           sum(if(marked IS NULL, notional * (p[1] - price_pct / 100), 0)) AS deal_pnl,
           sum(notional * coupon_rate / m * (floor(had * m) - floor(has * m))) AS coupon_income,
           sum(notional * (p[2] - p[1])) AS pull_to_par,
           sum(notional * (p[3] - p[2])) AS roll_down,
           sum(notional * (p[4] - p[3])) AS market_pnl
    FROM days JOIN prices USING (trade_id, obs_date)
    GROUP BY portfolio_id, curve_id, obs_date
)
SELECT *, coupon_income + pull_to_par + roll_down AS carry_pnl,
       deal_pnl + carry_pnl + market_pnl AS day_pnl
FROM causes
