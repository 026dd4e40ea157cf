"""Streaming jobs for risk: portfolio marks, factor alerts, book totals and trade marks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest

from tenorwise.functions.numbers import sum_columns
from tenorwise.functions.parsing import parse_yield
from tenorwise.functions.times import min_epoch_day, is_on_or_after_day, to_utc_date
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.jobs.curve_store import BY_CURVE_AND_MONTH, CurveStore
from tenorwise.jobs.merges import PositionStore
from tenorwise.operators.curves import get_last_two_curves
from tenorwise.operators.factors import (
    daily_changes,
    compute_factor_scores,
    with_changes,
)
from tenorwise.operators.trades import join_latest_quotes
from tenorwise.operators.valuation import (
    compute_book_totals,
    mark_portfolios,
    value_positions,
)
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.keyed_table import KeyedTable, PartitionSpec
from tenorwise.sources.results import ResultStore, run_concurrently
from tenorwise.sources.saved_stages import read_model
from tenorwise.sources.schemas import INPUT_SCHEMAS
from tenorwise.streaming.job import StreamingJob

# A score must fall outside the training range by more than this tolerance to be flagged.
EXTREME_MARGIN = 1e-6

# Subtracting an amount this large from a total could leave a rounding error of a hundredth of a cent.
MAX_STEP = 1e12

_COUNT_COLUMNS = ("valued_count", "rejected_count")
_AMOUNT_COLUMNS = ("net_notional", "price", "dv01")


class PortfolioMarks(StreamingJob):
    """Updates each portfolio's value, DV01 and daily P&L as quotes arrive.

    Only positions on curves whose last two clean dates changed are revalued. The book is stored
    by curve when the job first starts, so reads can skip all other positions.
    """

    def __init__(
        self,
        results: ResultStore,
        positions: DataFrame,
        manifest: DataFrame,
        grid: TenorGrid,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(results)
        self._book = results.keyed(
            "positions", INPUT_SCHEMAS["positions"], ["curve_id", "position_id"]
        )
        self._book.upsert(positions.where("curve_id IS NOT NULL"), commit=0)
        self._grid = grid
        self._curves = CurveStore(results, manifest, grid, settings)
        self._latest = results.keyed(
            "latest_curves",
            "curve_id string, base_date date, yields array<double>, previous_date date,"
            " previous_yields array<double>",
            CURVE_KEY,
        )
        self._marks = results.keyed(
            "marks",
            "portfolio_id long, curve_id string, base_date date, previous_date date,"
            " position_count long, price double, dv01 double, day_pnl double",
            ["curve_id", "portfolio_id"],
        )

    def merge(self, batch: DataFrame, commit: int) -> None:
        affected_range = self._curves.merge(batch, commit)
        latest_curves = get_last_two_curves(
            affected_range.read_with_context(self._curves.table)
        )
        self._latest.replace(
            affected_range.read_curves(self._latest, commit), latest_curves, commit
        )

        changed_curves = Lookup(self._latest.changes(commit), CURVE_KEY)
        if not changed_curves.is_empty:
            positions = self._book.read(near=changed_curves.rows)
            valuations = value_positions(positions, changed_curves, self._grid).where(
                "NOT is_removed"
            )
            stored_keys = self._marks.read(commit, near=changed_curves.rows).select(
                *self._marks.key
            )
            removed_keys = changed_curves.join_to(stored_keys, "portfolio_id").where(
                "is_removed"
            )
            self._marks.upsert(
                mark_portfolios(valuations, self._grid), commit, remove=removed_keys
            )

    def read(self) -> DataFrame:
        return self._marks.read()


class FactorAlerts(StreamingJob):
    """Scores curve moves with the model saved in ``trained`` and alerts on those exceeding ``sigmas``.

    ``trained`` also holds the ``shock_summary`` of the training scores. A late or corrected quote
    can insert, update or delete alerts from its observation date onward.
    """

    def __init__(
        self,
        results: ResultStore,
        trained: ResultStore,
        alert_from: date,
        manifest: DataFrame,
        grid: TenorGrid,
        settings: Settings = DEFAULT_SETTINGS,
        sigmas: float = 2.0,
    ):
        super().__init__(results)
        self._model = read_model(trained, grid)
        self._extremes = trained.read("shock_summary")
        self._is_alert = (col("obs_date") >= alert_from) & (F.abs("sigmas") > sigmas)
        self._grid = grid
        self._curves = CurveStore(results, manifest, grid, settings)
        self._alerts = results.keyed(
            "alerts",
            "curve_id string, obs_date date, pc int, score double, sigmas double,"
            " beyond_extreme boolean",
            ["obs_date", "curve_id", "pc"],
            partitioning=BY_CURVE_AND_MONTH,
        )

    def merge(self, batch: DataFrame, commit: int) -> None:
        affected_range = self._curves.merge(batch, commit)
        history = with_changes(
            affected_range.read_with_context(self._curves.table), self._grid
        )
        is_beyond_extreme = (
            expr("greatest(score - hist_max, hist_min - score)") > EXTREME_MARGIN
        )
        alerts = (
            compute_factor_scores(
                affected_range.changed(daily_changes(history)), self._model, self._grid
            )
            .where(self._is_alert)
            .join(self._extremes, ["curve_id", "pc"])
            .withColumn("beyond_extreme", is_beyond_extreme)
        )
        self._alerts.replace(
            affected_range.read_changed(self._alerts, commit), alerts, commit
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class BookRisk(StreamingJob):
    """Incrementally updates each portfolio's counts, value and DV01 as its positions change.

    Only the old and new versions of changed positions are valued, and the delta is added to the
    stored totals. A portfolio is fully recomputed if a subtracted amount is large enough to have
    caused floating-point precision loss in its total.
    """

    feeds = ("position_changes",)

    def __init__(
        self,
        results: ResultStore,
        positions: DataFrame,
        base: DataFrame,
        grid: TenorGrid,
    ):
        super().__init__(results)
        self._base = Lookup(base, CURVE_KEY)
        self._grid = grid
        self._book = PositionStore(results)
        self._totals = results.keyed(
            "book_risk",
            "portfolio_id long, valued_count long, rejected_count long, net_notional double,"
            " price double, dv01 double",
            ["portfolio_id"],
        )
        self._book.open(positions)
        self._totals.upsert(
            compute_book_totals(self._book.positions(), self._base, grid), commit=0
        )

    def merge(self, batch: DataFrame, commit: int) -> None:
        position_versions = self._book.merge(batch, commit)
        removed, added = (
            compute_book_totals(df, self._base, self._grid) for df in position_versions
        )
        is_lossy = greatest(*map(F.abs, _AMOUNT_COLUMNS)) >= MAX_STEP
        reversals = removed.withColumns(
            {name: -col(name) for name in (*_COUNT_COLUMNS, *_AMOUNT_COLUMNS)}
        )
        deltas = Lookup(
            reversals.withColumn("is_lossy", is_lossy).unionByName(
                added, allowMissingColumns=True
            ),
            ["portfolio_id"],
            any_lossy=bool_or("is_lossy"),
        )
        stored_totals = deltas.matching(self._totals.read(commit, near=deltas.rows))
        totals = (
            deltas.rows.unionByName(stored_totals, allowMissingColumns=True)
            .groupBy("portfolio_id")
            .agg(*sum_columns(*_COUNT_COLUMNS, *_AMOUNT_COLUMNS))
            .where("valued_count + rejected_count > 0")
            .withColumns(
                {
                    name: expr(f"if(valued_count = 0, 0, {name})")
                    for name in _AMOUNT_COLUMNS
                }
            )
        )
        if deltas.metrics["any_lossy"]:
            lossy_portfolios = Lookup(deltas.rows.where("is_lossy"), ["portfolio_id"])
            positions = lossy_portfolios.matching(self._book.positions(), "position_id")
            recomputed_totals = compute_book_totals(positions, self._base, self._grid)
            totals = lossy_portfolios.join_to(totals, None, "left_anti").unionByName(
                recomputed_totals
            )
        self._totals.upsert(totals, commit, remove=deltas.rows)

    def read(self) -> DataFrame:
        return self._totals.read()


def _get_days_to_mark(trades: DataFrame, quotes: DataFrame) -> Lookup:
    """Return the curves and days whose quotes are needed; ``is_open`` flags those to re-mark.

    A quote can match trades on the same day or the next, so a trade also needs the previous day's
    quotes.
    """
    days_affected_by_quotes = quotes.selectExpr(
        "curve_id", "explode(array(day, day + 1)) AS day"
    )
    days = (
        days_affected_by_quotes.union(trades.select("curve_id", "day"))
        .selectExpr("curve_id", "stack(2, day, true, day - 1, false) AS (day, is_open)")
        .groupBy("curve_id", "day")
        .agg(bool_or("is_open").alias("is_open"))
    )
    return Lookup(days, ["curve_id", "day"], earliest=min_epoch_day("day"))


class TradeMarks(StreamingJob):
    """Joins each trade to its curve's latest ``tenor`` quote from the preceding 24 hours.

    Either feed may lag the other. Each batch re-marks trades only on the curves and days for
    which it contains a trade, or a quote that could match one.
    """

    feeds = ("bond_trades", "yield_quotes")

    def __init__(self, results: ResultStore, manifest: DataFrame, tenor: str = "10Y"):
        super().__init__(results)
        benchmarks = manifest.where(col("tenor") == tenor).select(
            "series_id", "curve_id"
        )
        self._benchmarks = Lookup(benchmarks, ["series_id"])
        quote_schema = "quote_id long, published_at timestamp, yield_pct double"
        self._quotes = results.keyed(
            "benchmark_quotes",
            f"day date, curve_id string, obs_date date, {quote_schema}",
            ["day", "quote_id"],
            partitioning=PartitionSpec(by_hash="quote_id", by_month="day"),
        )
        self._trades = results.keyed(
            "trade_marks",
            f"day date, curve_id string, trade_id long, traded_at timestamp, {quote_schema}",
            ["day", "trade_id"],
            partitioning=PartitionSpec(by_hash="trade_id", by_month="day"),
        )

    def merge(self, batch: DataFrame, commit: int) -> None:
        quotes = batch.where("obs_date IS NOT NULL").drop("curve_id")
        benchmark_quotes = self._benchmarks.join_to(quotes, "quote_id").withColumns(
            {
                "day": to_utc_date("published_at"),
                "yield_pct": parse_yield(col("value_text")),
            }
        )
        valid_quotes = benchmark_quotes.where("yield_pct IS NOT NULL").select(
            *self._quotes.columns
        )
        self._quotes.upsert(valid_quotes.distinct(), commit)

        trade_cols = ("day", "curve_id", "trade_id", "traded_at")
        new_trades = batch.where("trade_id IS NOT NULL").withColumn(
            "day", to_utc_date("traded_at")
        )
        new_trades = checkpoint(new_trades.select(*trade_cols))
        days = _get_days_to_mark(new_trades, self._quotes.changes(commit))

        def read_required_days(
            table: KeyedTable, before_commit: int | None, id_col: str
        ) -> DataFrame:
            df = table.read(before_commit, near=days.rows)
            return days.join_to(
                df.where(is_on_or_after_day("day", days.metrics["earliest"])), id_col
            )

        def get_trades_to_mark() -> DataFrame:
            stored_trades = read_required_days(self._trades, commit, "trade_id").where(
                "is_open"
            )
            return checkpoint(
                stored_trades.select(*trade_cols).union(new_trades).distinct()
            )

        trades, quotes = run_concurrently(
            batch.sparkSession,
            get_trades_to_mark,
            lambda: checkpoint(read_required_days(self._quotes, None, "quote_id")),
        )
        self._trades.upsert(join_latest_quotes(trades, quotes), commit)

    def read(self) -> DataFrame:
        return self._trades.read().select(
            "trade_id", "quote_id", "published_at", "yield_pct"
        )
