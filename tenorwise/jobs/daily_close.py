"""Daily close job: ingest the day's data, mark to market, recalibrate and run stress scenarios.

Each close writes to its own directory and reads state only from the previous close. The summary is
written last and acts as the commit marker, so a failed close cannot corrupt published data and is
safe to retry.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tenorwise.grid import TenorGrid
from tenorwise.jobs.close_explain import compute_pnl_attribution
from tenorwise.jobs.loading import load_downloads
from tenorwise.jobs.risk_run import RiskRun
from tenorwise.operators import positions
from tenorwise.operators.quotes import merge_download
from tenorwise.operators.valuation import SLEEVE_KEY, value_positions
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.results import MissingResultError, ResultStore, run_concurrently
from tenorwise.sources.saved_stages import read_base_curves
from tenorwise.sources.schemas import RESULT_SCHEMAS, column_names


@dataclass(frozen=True)
class DailyClose:
    """Manages the numbered daily closes stored under ``results``. Close 0 is the initial state."""

    results: ResultStore
    manifest: DataFrame
    grid: TenorGrid
    settings: Settings = DEFAULT_SETTINGS

    def tables(self, close_number: int) -> ResultStore:
        """Return the store for a close's merged quotes, book, stage outputs and quarantined rows."""
        return ResultStore(
            self.results.spark, self.results.path(f"closes/{close_number}")
        )

    def open(self, quotes: DataFrame, book: DataFrame) -> None:
        """Initialize close 0 with ``quotes``, ``book`` and its valuation, unless it already exists."""
        initial_store = self.tables(0)
        if not initial_store.has("valued_positions"):
            initial_store.write(
                merged_quotes=quotes, book=positions.to_initial_upserts(book)
            )
            self._run(initial_store).run(["clean_yield_curves", "value_positions"])

    def close(
        self, close_number: int, download_dir: str, changes: DataFrame
    ) -> DataFrame:
        """Run the given close unless it is already published, and return its summary.

        Args:
            download_dir: the directory containing the day's yield files.
            changes: the day's position changes. Late and duplicate changes are handled safely.
        """
        before = self._published(close_number - 1)
        today = self.tables(close_number)
        if not today.has("close_summary"):
            run_concurrently(
                self.results.spark,
                partial(self._merge_quotes, before, today, download_dir),
                partial(_merge_book, before, today, changes),
            )
            risk_run = self._run(today)
            risk_run.run(risk_run.stages(through="sum_portfolios"))
            today.write(close_summary=_build_close_summary(before, today, self.grid))
        return today.read("close_summary")

    def explain(self, close_number: int, since: int | None = None) -> DataFrame:
        """Compute each portfolio's P&L attribution between closes ``since`` and ``close_number``.

        ``since`` defaults to the previous close. Both must be published, and neither is modified.
        """
        baseline = close_number - 1 if since is None else since
        if baseline >= close_number:
            raise ValueError(
                f"close {baseline} does not come before close {close_number}"
            )
        return compute_pnl_attribution(
            self._published(baseline), self._published(close_number), self.grid
        )

    def _published(self, close_number: int) -> ResultStore:
        store = self.tables(close_number)
        if not store.has("close_summary" if close_number else "valued_positions"):
            raise MissingResultError(f"close {close_number} is absent or unfinished")
        return store

    def _merge_quotes(
        self, before: ResultStore, today: ResultStore, download_dir: str
    ) -> None:
        new_quotes = load_downloads(download_dir, self.manifest, self.grid, today)
        today.write(
            merged_quotes=merge_download(before.read("merged_quotes"), new_quotes)
        )

    def _run(self, store: ResultStore) -> RiskRun:
        quotes = store.read("merged_quotes")
        book = positions.get_upserted_positions(store.read("book"))
        return RiskRun(store, self.grid, quotes, positions=book, settings=self.settings)


def _merge_book(before: ResultStore, today: ResultStore, changes: DataFrame) -> None:
    today.write(
        book=positions.merge_latest_changes(before.read("book"), changes),
        quarantined_changes=positions.find_unknown_changes(changes).withColumn(
            "reason", lit("unknown_change_type")
        ),
    )


def _build_close_summary(
    before: ResultStore, today: ResultStore, grid: TenorGrid
) -> DataFrame:
    """Return one row per portfolio in either close, counting each current position exactly once."""
    opening_df = before.read("valued_positions").selectExpr(
        *positions.POSITION_COLUMNS, "price AS opening_price"
    )
    revalued_df = value_positions(opening_df, read_base_curves(today, grid), grid)
    min_pnl_df = (
        today.read("portfolio_pnl")
        .groupBy(*SLEEVE_KEY)
        .agg(F.min("total_pnl").alias("least"))
    )
    contributions = [
        (opening_df, "opening_price"),
        (before.read("rejected_positions"), "0D AS opening_price"),
        (revalued_df, "price - opening_price AS market_pnl"),
        (today.read("rejected_positions"), "1L AS rejected_count"),
        (
            today.read("valued_positions"),
            "1L AS stressed_count",
            "price AS closing_price",
        ),
        (
            today.read("unstressed_positions"),
            "-1L AS stressed_count",
            "1L AS unstressed_count",
        ),
        (min_pnl_df, "0 - least AS stress_loss"),
    ]
    measure_dfs = (
        df.selectExpr("portfolio_id", *exprs) for df, *exprs in contributions
    )
    _, *measures = column_names(RESULT_SCHEMAS["close_summary"])
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), measure_dfs)
        .groupBy("portfolio_id")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
    )
