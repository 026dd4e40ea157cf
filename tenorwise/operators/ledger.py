"""Daily P&L of bond trades: aged positions marked to market, plus their cash flows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lit,
    size,
    struct,
    when,
)

from tenorwise.functions.bonds import unit_price, with_coupon_schedule
from tenorwise.functions.interpolation import interpolate_sql, locate
from tenorwise.functions.numbers import is_finite, sum_columns
from tenorwise.functions.times import min_epoch_day, is_on_or_after_day, to_utc_date
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.positions import repartition_positions, first_failed_check
from tenorwise.operators.valuation import SLEEVE_KEY
from tenorwise.plans.joins import SALT_COLUMN, Lookup
from tenorwise.plans.lineage import checkpoint_measured
from tenorwise.plans.sizing import spread, get_parallelism, estimate_task_count

DAYS_PER_YEAR = 365.25

# (Trade, date) pairs per task. This also bounds the aggregated rows a task holds in memory.
MARKS_PER_TASK = 4_000_000

CARRY_COLUMNS = ("coupon_income", "pull_to_par", "roll_down")
ATTRIBUTION_COLUMNS = ("deal_pnl", *CARRY_COLUMNS, "market_pnl")

_TRADE_TERM_COLUMNS = (
    "maturity_years",
    "notional",
    "coupon_rate",
    "payments_per_year",
    "price_pct",
)


class TradeLedger:
    """Deduplicates ``trades`` and marks each on every clean curve date from its UTC trade date on.

    A trade needs valid terms, a non-null coupon and a positive price. A sale is a position with a
    negative notional, and is never matched against a purchase. Cash earns no interest.
    """

    def __init__(self, trades: DataFrame, curves: DataFrame, grid: TenorGrid):
        self._columns = trades.columns
        self._grid = grid
        has_valid_price = is_finite("price_pct") & (col("price_pct") > 0)
        rejection_reason = coalesce(
            first_failed_check(),
            when(col("coupon_rate").isNull(), "unknown_coupon").when(
                ~has_valid_price, "bad_price"
            ),
        )
        if estimate_task_count(trades) > get_parallelism(trades.sparkSession):
            trades = spread(trades, "trade_id")
        self._trades, metrics = checkpoint_measured(
            trades.distinct()
            .withColumns({"kind": lit("bond"), "trade_date": to_utc_date("traded_at")})
            .withColumn("fault", rejection_reason),
            first_day=min_epoch_day("trade_date"),
        )
        history_entry = when(
            is_on_or_after_day("obs_date", metrics["first_day"]),
            struct("obs_date", "yields"),
        )
        histories = curves.groupBy(*CURVE_KEY).agg(
            collect_list(history_entry).alias("history"),
            F.max("obs_date").alias("last_date"),
        )
        self._histories = Lookup(histories, CURVE_KEY, days=F.max(size("history")))

    def daily_lines(self) -> DataFrame:
        """Return the open trade count, market value, cash and P&L per portfolio, curve and date.

        Trades are shuffled once, before they are exploded by date, and each portfolio is then
        aggregated within its partition. Only large portfolios are split across partitions and need
        a second shuffle of their partial aggregates.
        """
        marks = _compute_daily_marks(self._placed(self._histories), self._grid)
        return _aggregate_by_sleeve(marks, _lines)

    def daily_causes(self) -> DataFrame:
        """Attribute the ``day_pnl`` of :meth:`daily_lines` to five components, with no residual.

        A position is moved from its previous mark to today's in steps, each a full repricing:

        - ``deal_pnl``: the model price minus the trade price, on a trade's first date only.
        - ``coupon_income``: the coupons that fell due since the previous mark.
        - ``pull_to_par``: fewer remaining periods at the previous yield, through to redemption.
        - ``roll_down``: the previous curve's yield at the shorter maturity.
        - ``market_pnl``: today's curve in place of the previous one.

        ``carry_pnl`` is the sum of the middle three. A trade opens on the first clean curve date on
        or after its trade date, and is counted there in ``new_count``. It has no market P&L on that
        date, but does have carry if it was traded earlier, for example on a weekend.
        """
        entry_sql = "struct(day.obs_date, day.yields, get(days, place - 1) AS prior)"
        lagged_histories = self._histories.rows.selectExpr(
            *CURVE_KEY, "sort_array(history) AS days"
        ).selectExpr(
            *CURVE_KEY, f"transform(days, (day, place) -> {entry_sql}) AS history"
        )
        attribution = _compute_daily_attribution(
            self._placed(Lookup(lagged_histories, CURVE_KEY)), self._grid
        )
        return _aggregate_by_sleeve(attribution, _aggregate_attribution)

    def unbooked_trades(self) -> DataFrame:
        """Return the distinct trades that are not booked on any date, with the ``reason``."""
        missing_curve_reason = when(col("last_date").isNull(), "no_curve").when(
            col("trade_date") > col("last_date"), "after_last_curve_date"
        )
        return (
            self._histories.narrowed("last_date")
            .join_to(self._trades, "trade_id", "left")
            .select(
                *self._columns, coalesce("fault", missing_curve_reason).alias("reason")
            )
            .where("reason IS NOT NULL")
        )

    def _placed(self, histories: Lookup) -> DataFrame:
        """Partition valid trades by curve and ``part``, and join each to its curve ``history``."""
        valid_trades = self._trades.where("fault IS NULL")
        positions = valid_trades.selectExpr(
            "trade_id AS position_id", *SLEEVE_KEY, "trade_date", *_TRADE_TERM_COLUMNS
        )
        max_days = self._histories.metrics["days"] or 1
        partitioned, hot_keys = repartition_positions(
            positions, rows_per_task=MARKS_PER_TASK // max_days + 1
        )
        return histories.join_salted(
            partitioned.withColumn("part", col(SALT_COLUMN)), hot_keys
        )


def _aggregate_by_sleeve(days: DataFrame, total: Callable[..., DataFrame]) -> DataFrame:
    """Aggregate with ``total`` per portfolio and curve, shuffling only groups that were split."""
    unsplit_totals = total(days.where("NOT is_split"), (*SLEEVE_KEY, "part")).drop(
        "part"
    )
    return unsplit_totals.unionByName(total(days.where("is_split"), SLEEVE_KEY))


def _remaining_years_sql(date_sql: str) -> str:
    return f"greatest(maturity_years - datediff({date_sql}, trade_date) / {DAYS_PER_YEAR}D, 0D)"


def _compute_daily_marks(trades: DataFrame, grid: TenorGrid) -> DataFrame:
    """Mark each trade on each date of its ``history``, redeeming it once no full period remains."""
    aged_trades = (
        with_coupon_schedule(trades)
        .withColumnRenamed("periods", "dealt_periods")
        .selectExpr("* EXCEPT (history)", "inline(history)")
        .where("obs_date >= trade_date")
        .withColumn("years_left", expr(_remaining_years_sql("obs_date")))
        .withColumn("periods", expr("double(floor(years_left * frequency))"))
    )
    return (
        locate(aged_trades, grid, "years_left")
        .selectExpr("*", f"{interpolate_sql('yields')} / 100 AS ytm")
        .selectExpr(
            "*",
            f"if(periods > 0, notional * {unit_price('ytm')}, 0) AS market_value",
            "notional * coupon_rate / frequency * (dealt_periods - periods) AS coupon_income",
            "if(periods > 0, 0, notional) - notional * price_pct / 100 AS principal",
        )
    )


def _lines(marks: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_pnl = lag("total_pnl", default=0.0).over(
        Window.partitionBy(*keys).orderBy("obs_date")
    )
    return (
        marks.groupBy(*keys, "obs_date")
        .agg(
            expr("count_if(periods > 0) AS open_count"),
            *sum_columns("market_value", "coupon_income"),
            expr("sum(coupon_income) + sum(principal) AS cash_balance"),
        )
        .withColumn("total_pnl", col("market_value") + col("cash_balance"))
        .withColumn("day_pnl", col("total_pnl") - previous_pnl)
    )


def _compute_daily_attribution(trades: DataFrame, grid: TenorGrid) -> DataFrame:
    """Compute ``ATTRIBUTION_COLUMNS`` per trade and date; ``history`` entries need a ``prior``."""
    trade_days = (
        with_coupon_schedule(trades)
        .selectExpr("* EXCEPT (history, periods)", "inline(history)")
        .where("obs_date >= trade_date")
        .selectExpr("*", "coalesce(prior.obs_date < trade_date, true) AS is_new")
        .selectExpr(
            "*",
            "if(is_new, yields, prior.yields) AS old_yields",
            f"{_remaining_years_sql('greatest(prior.obs_date, trade_date)')} AS old_years",
            f"{_remaining_years_sql('obs_date')} AS years_left",
        )
    )
    old_prices = _with_unit_prices(
        trade_days, grid, "old_years", old_price="old_yields"
    )
    old_prices = old_prices.withColumnRenamed("periods", "old_periods")
    repriced = _with_unit_prices(
        old_prices, grid, "years_left", rolled_price="old_yields", new_price="yields"
    )
    return repriced.selectExpr(
        "*", f"{unit_price('old_price_ytm')} AS aged_price"
    ).selectExpr(
        "*",
        "if(is_new, notional * (old_price - price_pct / 100), 0) AS deal_pnl",
        "notional * coupon_rate / frequency * (old_periods - periods) AS coupon_income",
        "notional * (aged_price - old_price) AS pull_to_par",
        "notional * (rolled_price - aged_price) AS roll_down",
        "notional * (new_price - rolled_price) AS market_pnl",
    )


def _with_unit_prices(
    days: DataFrame, grid: TenorGrid, years: str, **curves: str
) -> DataFrame:
    """Add ``periods`` for ``years``, plus ``<name>`` (unit price) and ``<name>_ytm`` per curve."""
    ytm_exprs = [
        f"{interpolate_sql(curve)} / 100 AS {name}_ytm"
        for name, curve in curves.items()
    ]
    return (
        locate(days, grid, years)
        .selectExpr(
            *days.columns, f"double(floor({years} * frequency)) AS periods", *ytm_exprs
        )
        .selectExpr("*", *(f"{unit_price(f'{name}_ytm')} AS {name}" for name in curves))
    )


def _aggregate_attribution(causes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        causes.groupBy(*keys, "obs_date")
        .agg(count_if("is_new").alias("new_count"), *sum_columns(*ATTRIBUTION_COLUMNS))
        .selectExpr(
            "*",
            f"{' + '.join(CARRY_COLUMNS)} AS carry_pnl",
            f"{' + '.join(ATTRIBUTION_COLUMNS)} AS day_pnl",
        )
    )
