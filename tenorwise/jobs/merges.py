"""Jobs that merge incremental batches into stored tables. All merges are idempotent."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.jobs.curve_store import BY_CURVE_AND_MONTH
from tenorwise.operators.positions import (
    to_initial_upserts,
    deciding_changes,
    find_unknown_changes,
    get_upserted_positions,
)
from tenorwise.operators.quotes import QUOTE_KEY, merge_download
from tenorwise.operators.repricing import reprice
from tenorwise.operators.scenarios import SCENARIO_KEY
from tenorwise.operators.valuation import SLEEVE_KEY
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.plans.sieve import flag_matching_keys
from tenorwise.sources.folders import materialize_to_parquet
from tenorwise.sources.results import ResultStore, run_concurrently
from tenorwise.sources.schemas import INPUT_SCHEMAS, RESULT_SCHEMAS, SCENARIO_PNL_LAYOUT


class QuoteHistory:
    """Quote history table, maintained by upserting new downloads."""

    def __init__(self, results: ResultStore):
        self.table = results.keyed(
            "quote_history",
            RESULT_SCHEMAS["file_quotes"],
            QUOTE_KEY,
            partitioning=BY_CURVE_AND_MONTH,
        )

    def open(self, quotes: DataFrame) -> None:
        """Initialize the table with ``quotes``, unless it already exists."""
        self.table.upsert(quotes, commit=0)

    def merge(self, download: DataFrame) -> DataFrame:
        """Upsert a download's new and updated quotes, and return the merge outcome for every key."""
        outcomes = materialize_to_parquet(merge_download(self.table.read(), download))
        self.table.upsert(outcomes.where("outcome <> 'kept'"), self.table.next_commit())
        return outcomes


class PositionDelta(NamedTuple):
    """The position versions that a merge removed (``left``) and added (``entered``)."""

    left: DataFrame
    entered: DataFrame


class PositionStore:
    """Position table, maintained from a CDC feed of upserts and deletes that may be out of order.

    Each row records the change that last wrote it, and deleted positions are kept as tombstones, so
    a late-arriving older change can neither overwrite nor restore a position.
    """

    def __init__(self, results: ResultStore):
        self.table = results.keyed("book", RESULT_SCHEMAS["book"], ["position_id"])
        self.quarantine = results.keyed(
            "quarantined_changes", INPUT_SCHEMAS["position_changes"], ["change_id"]
        )

    def open(self, positions: DataFrame) -> None:
        """Initialize the table with ``positions``, unless it already exists."""
        self.table.upsert(to_initial_upserts(positions), commit=0)

    def positions(self) -> DataFrame:
        """Return the active positions with their ``last_change_id``, which is null if never changed."""
        return get_upserted_positions(self.table.read())

    def merge(self, changes: DataFrame, commit: int | None = None) -> PositionDelta:
        """Apply the changes in a batch that are newer than the stored rows."""
        commit = self.table.next_commit() if commit is None else commit
        latest_changes = Lookup(deciding_changes(changes), ["position_id"])
        existing_df = latest_changes.matching(
            self.table.read(commit, near=latest_changes.rows)
        )
        old_df = existing_df.selectExpr("position_id", "struct(*) AS old")
        updates_df = checkpoint(
            latest_changes.rows.join(old_df, "position_id", "left").where(
                "old.change_id IS NULL OR (changed_at, change_id) > (old.changed_at, old.change_id)"
            )
        )
        run_concurrently(
            changes.sparkSession,
            lambda: self.table.upsert(updates_df, commit),
            lambda: self.quarantine.upsert(find_unknown_changes(changes), commit),
        )
        return PositionDelta(
            get_upserted_positions(updates_df.select("old.*")),
            get_upserted_positions(updates_df),
        )


class PnlStore:
    """Per-position scenario P&L table, refreshed incrementally by repricing only changed positions.

    ``curves`` holds the base ``yields`` and the ``scenarios``, which are fixed across refreshes.
    Positions are tracked in a dedicated :class:`PositionStore`, so changes may be late, duplicated
    or out of order.
    """

    def __init__(self, results: ResultStore, curves: DataFrame, grid: TenorGrid):
        self.table = results.keyed(
            "position_pnl",
            RESULT_SCHEMAS["scenario_pnl"],
            ["position_id"],
            in_place=True,
            layout=SCENARIO_PNL_LAYOUT,
        )
        self.book = PositionStore(
            ResultStore(results.spark, results.path("priced_book"))
        )
        self._curves = Lookup(curves, CURVE_KEY)
        self._grid = grid

    def open(self, positions: DataFrame) -> None:
        """Initialize the table with the scenario P&L of ``positions``, unless it already exists."""
        pnl = reprice(positions, self._curves, self._grid, by_portfolio=True)
        run_concurrently(
            positions.sparkSession,
            lambda: self.book.open(positions),
            lambda: self.table.upsert(pnl, commit=0),
        )

    def _catch_up(self) -> None:
        """Reprice position commits missing from the P&L table, e.g. after a failed refresh."""
        for commit in range(self.table.next_commit(), self.book.table.next_commit()):
            applied_changes = self.book.table.changes(commit)
            upserted_df = get_upserted_positions(applied_changes)
            repriced_df = reprice(
                upserted_df, self._curves, self._grid, by_portfolio=True
            )
            self.table.upsert(repriced_df, commit, remove=applied_changes)

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply the ``changes`` that are newer than the stored results.

        Returns:
            The old and new row count and total P&L per scenario, for each portfolio and curve that
            contains a changed position before or after the refresh.
        """
        self._catch_up()
        commit = self.table.next_commit()
        self.book.merge(changes, commit)
        self._catch_up()
        applied_changes = self.book.table.changes(commit)

        # Unchanged rows count as both old and new, replaced rows only as old, added rows only as new.
        snapshot_df = self.table.read(before=commit)
        pnl_df = snapshot_df.select(
            "position_id", *SLEEVE_KEY, *SCENARIO_KEY, "total_pnl"
        )
        old_df = flag_matching_keys(
            pnl_df, applied_changes, ["position_id"], "is_touched"
        )
        old_df = old_df.withColumn("is_new", ~col("is_touched"))
        added_df = self.table.changes(commit).where("NOT is_removed")
        return (
            old_df.unionByName(
                added_df.withColumn("is_old", lit(False)), allowMissingColumns=True
            )
            .fillna(True, subset=["is_old", "is_new"])
            .groupBy(*SLEEVE_KEY, *SCENARIO_KEY)
            .agg(
                count_if("is_old").alias("old_count"),
                count_if("is_new").alias("new_count"),
                expr("sum(if(is_old, total_pnl, 0)) AS old_pnl"),
                expr("sum(if(is_new, total_pnl, 0)) AS new_pnl"),
                expr("bool_or(is_old <> is_new) AS affected"),
            )
            .where("affected")
            .drop("affected")
        )
