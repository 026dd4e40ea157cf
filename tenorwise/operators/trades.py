"""Bond trades: model prices at trade time, implied yields and benchmark quotes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    unix_micros,
    when,
)

from tenorwise.functions.bonds import (
    compute_unit_prices,
    with_duration,
    with_coupon_schedule,
)
from tenorwise.functions.numbers import is_finite
from tenorwise.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_period_index,
    to_utc_date,
)
from tenorwise.grid import TenorGrid
from tenorwise.operators.curves import get_curves_as_of
from tenorwise.operators.positions import TERM_CHECKS, has_valid_terms
from tenorwise.operators.valuation import with_valuations, without_terms_unless
from tenorwise.plans.joins import HotKeys, Lookup
from tenorwise.plans.ordering import with_running_max

# Search interval and iteration count for the implied yield bisection.
YIELD_RANGE = (-0.5, 2.0)
BISECTION_ITERATIONS = 52


def with_model_prices(
    trades: DataFrame, curves: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Deduplicate trades and value each as a bond on the last clean curve before its UTC date.

    ``is_priceable`` is true if the terms are valid and the coupon is not null. The measures are
    null if it is false or no such curve exists. ``price_gap`` is the trade price minus the model
    price.
    """
    dated_trades = trades.withColumn("as_of", to_utc_date("traded_at") - 1)
    is_priceable = coalesce(
        has_valid_terms() & col("coupon_rate").isNotNull(), lit(False)
    )
    trades_with_curves = (
        Lookup(get_curves_as_of(curves, dated_trades), ["curve_id", "as_of"])
        .join_to(dated_trades.distinct(), "trade_id", "left", count_on=dated_trades)
        .withColumn("kind", lit("bond"))
        .withColumn("is_priceable", is_priceable)
        .transform(without_terms_unless, col("is_priceable"))
    )
    has_price = is_finite("price_pct") & (col("price_pct") > 0)
    return (
        with_valuations(trades_with_curves, grid)
        .withColumn("model_price_pct", 100 * col("unit_price"))
        .withColumn(
            "price_gap", when(has_price, col("price_pct") - col("model_price_pct"))
        )
    )


def price_trades(trades: DataFrame, curves: DataFrame, grid: TenorGrid) -> DataFrame:
    """Compare the model price with the trade price for trades with valid terms and a coupon."""
    pruned_trades = trades.drop("portfolio_id", "instrument", "off_market")
    return (
        with_model_prices(pruned_trades, curves, grid)
        .where("is_priceable")
        .select("trade_id", "curve_date", "ytm", "model_price_pct", "dv01", "price_gap")
    )


def solve_yields(
    coupon_rate: np.ndarray,
    frequency: np.ndarray,
    periods: np.ndarray,
    unit_price: np.ndarray,
) -> np.ndarray:
    """Solve for the yields implied by ``unit_price`` by bisection; NaN outside ``YIELD_RANGE``."""

    def price_at_yield(ytm: np.ndarray | float) -> np.ndarray:
        return compute_unit_prices(coupon_rate / frequency, ytm / frequency, periods)

    min_yield, max_yield = YIELD_RANGE
    ytm, step = np.full(len(unit_price), min_yield), max_yield - min_yield
    for _ in range(BISECTION_ITERATIONS):
        step /= 2
        ytm += step * (price_at_yield(ytm + step) >= unit_price)
    return np.where(
        (price_at_yield(min_yield) >= unit_price)
        & (unit_price >= price_at_yield(max_yield)),
        ytm,
        np.nan,
    )


def implied_yields(trades: DataFrame) -> DataFrame:
    """Compute each trade's yield to maturity from its price, and its duration at that yield.

    ``status`` is ``invalid`` for invalid terms or prices, ``out_of_range`` if no yield in
    ``YIELD_RANGE`` matches the price, and ``solved`` otherwise.
    """

    @arrow_udf("double")
    def solve_yields_udf(*columns: pa.Array) -> pa.Array:
        arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
        return pa.array(solve_yields(*arrays), from_pandas=True)

    is_valid = (
        expr(f"({TERM_CHECKS['bad_maturity']}) AND ({TERM_CHECKS['bad_frequency']})")
        & col("coupon_rate").between(0, 1)
        & is_finite("price_pct")
        & (col("price_pct") > 0)
    )
    status_sql = """CASE WHEN (periods >= 1) IS NOT TRUE THEN 'invalid'
                     WHEN implied_ytm IS NULL THEN 'out_of_range' ELSE 'solved' END"""
    trade_price = expr("if(periods >= 1, price_pct / 100, NULL)")
    term_columns = (
        "maturity_years",
        "notional",
        "coupon_rate",
        "payments_per_year",
        "price_pct",
    )
    return (
        with_coupon_schedule(
            without_terms_unless(
                trades.select("trade_id", *term_columns).distinct(), is_valid
            )
        )
        .withColumn(
            "implied_ytm",
            solve_yields_udf("coupon_rate", "frequency", "periods", trade_price),
        )
        .transform(with_duration, "implied_ytm")
        .selectExpr(
            "trade_id", f"{status_sql} AS status", "implied_ytm", "modified_duration"
        )
    )


def join_latest_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each trade to the latest quote published for its curve in the preceding 24 hours.

    Quotes are ranked by ``obs_date``, then ``published_at``, then ``quote_id``. The lookback window
    covers the start of the trade's day and the end of the previous day, so a forward running
    maximum over the former and a backward one over the latter find the match. This avoids a range
    join between trades and the many quotes of a hot curve.

    Each quote emits a publish event and an expiry event, so both maxima are computed within the
    trade's own day, after one shuffle. Only hot (curve, day) keys are bucketed by minute. Both
    inputs are read more than once and should be scans or checkpoints.
    """
    has_join_keys = col("curve_id").isNotNull() & col("traded_at").isNotNull()
    trade_events = trades.where(has_join_keys).selectExpr(
        "*", "unix_micros(traded_at) AS _time", "true AS _is_trade"
    )
    quote_sql = "struct(obs_date, published_at, quote_id, yield_pct)"
    published_col = "_published"
    quote_events_sql = f"stack(2, {published_col}, {quote_sql}, NULL, {published_col} + {MICROS_PER_DAY}, NULL, {quote_sql})"
    events = (
        quotes.where("curve_id IS NOT NULL AND published_at IS NOT NULL")
        .withColumn(published_col, unix_micros("published_at"))
        .selectExpr("curve_id", f"{quote_events_sql} AS (_time, _fresh, _expiring)")
        .unionByName(trade_events, allowMissingColumns=True)
        .withColumn("_midnight", expr(f"_time - pmod(_time, {MICROS_PER_DAY})"))
    )
    day_key = ("curve_id", "_midnight")
    is_trade = col("_is_trade")
    hot_keys = HotKeys(events, day_key)
    bucketed_events = hot_keys.with_parts(events, day_key, "_minute").withColumn(
        "_minute", expr(f"if(_minute > 1, _time div {MICROS_PER_MINUTE}, NULL)")
    )
    return (
        with_running_max(
            bucketed_events,
            day_key,
            "_minute",
            "_time",
            "_fresh",
            is_trade,
            "_expiring",
            hot_keys.tasks,
        )
        .withColumn("_best", greatest("_fresh", "_expiring"))
        .select(
            *trades.columns, "_best.quote_id", "_best.published_at", "_best.yield_pct"
        )
        .unionByName(trades.where(~has_join_keys), allowMissingColumns=True)
    )
