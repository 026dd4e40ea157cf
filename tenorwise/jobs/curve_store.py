"""Quote and clean curve tables, updated incrementally from feed batches arriving in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr

from tenorwise.functions.times import min_epoch_day, is_on_or_after_day
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.cleaning import clean_curves, diff_curves
from tenorwise.operators.quotes import get_current_quotes
from tenorwise.plans.joins import Lookup
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.keyed_table import KeyedTable, PartitionSpec
from tenorwise.sources.results import ResultStore
from tenorwise.sources.schemas import RESULT_SCHEMAS

# How many days before a new quote to search the stored curves for clean dates to recompute from.
LOOKBACK_DAYS = 31

BY_CURVE_AND_MONTH = PartitionSpec(by_hash="curve_id", by_month="obs_date")

_QUOTES_SCHEMA = f"{RESULT_SCHEMAS['current_quotes']}, published_at timestamp"
_CURVES_SCHEMA = (
    "curve_id string, obs_date date, yields array<double>, filled array<boolean>"
)


class QuoteStore:
    """Stores the latest quote for each curve, tenor and date."""

    def __init__(self, results: ResultStore, manifest: DataFrame, grid: TenorGrid):
        key_cols = ("obs_date", "curve_id", "tenor")
        version_cols = ("published_at", "quote_id")
        self.table = results.keyed(
            "standing_quotes",
            _QUOTES_SCHEMA,
            key_cols,
            version_cols,
            BY_CURVE_AND_MONTH,
        )
        self._manifest = manifest
        self._grid = grid

    def merge(self, messages: DataFrame, commit: int) -> DataFrame:
        """Upsert the latest version of each quote in ``messages``, and return those versions."""
        self.table.upsert(
            get_current_quotes(messages, self._manifest, self._grid), commit
        )
        return self.table.changes(commit)


def _filter_since(df: DataFrame, date_ranges: Lookup, start_col: str) -> DataFrame:
    """Keep rows on or after their curve's ``start_col``. The earliest start also prunes the scan."""
    pruned = df.where(is_on_or_after_day("obs_date", date_ranges.metrics[start_col]))
    return (
        date_ranges.join_to(pruned, spread_by=None)
        .where(f"obs_date >= {start_col}")
        .select(df.columns)
    )


def _read_since(
    table: KeyedTable, before_commit: int | None, date_ranges: Lookup, start_col: str
) -> DataFrame:
    """Read the stored rows dated on or after each curve's ``start_col``.

    Partitions are pruned per bucket, so an early start widens the scan only for that curve's bucket.
    """
    start_dates = date_ranges.rows.select("curve_id", col(start_col).alias("obs_date"))
    return _filter_since(
        table.read(before_commit, near=start_dates, onward=True), date_ranges, start_col
    )


class RecomputeRange:
    """The date range of each curve's history that a batch of quotes can affect.

    Dates before a curve's earliest new quote are unaffected. Recomputing the rest only requires
    starting ``num_context_dates`` clean dates before that quote. If the lookback window has fewer,
    the curve is recomputed from the start of its history.
    """

    def __init__(
        self,
        new_quotes: DataFrame,
        curves: KeyedTable,
        commit: int,
        num_context_dates: int,
    ):
        lookback_ranges = Lookup(
            new_quotes.groupBy("curve_id").agg(
                F.min("obs_date").alias("changed_from"),
                date_sub(F.min("obs_date"), LOOKBACK_DAYS).alias("context_from"),
            ),
            CURVE_KEY,
            context_from=min_epoch_day("context_from"),
        )
        stored_curves = _read_since(curves, commit, lookback_ranges, "context_from")
        prior_dates_sql = "sort_array(collect_list(if(obs_date < changed_from, obs_date, NULL)), false)"
        context_from_sql = f"coalesce(get({prior_dates_sql}, {num_context_dates - 1}), DATE '0001-01-01') AS context_from"
        date_ranges = (
            lookback_ranges.rows.join(stored_curves, "curve_id", "left")
            .groupBy("curve_id", "changed_from")
            .agg(expr(context_from_sql))
        )
        min_date_metrics = {
            name: min_epoch_day(name) for name in ("changed_from", "context_from")
        }
        self._spans = Lookup(date_ranges, CURVE_KEY, **min_date_metrics)

    def changed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows dated on or after their curve's earliest new quote."""
        return _filter_since(df, self._spans, "changed_from")

    def read_changed(self, table: KeyedTable, before_commit: int) -> DataFrame:
        """Read the :meth:`changed` rows of ``table`` as they were prior to ``before_commit``."""
        return _read_since(table, before_commit, self._spans, "changed_from")

    def read_with_context(self, table: KeyedTable) -> DataFrame:
        """Read the current affected rows of ``table``, plus the earlier rows they depend on."""
        return _read_since(table, None, self._spans, "context_from")

    def read_curves(self, table: KeyedTable, before_commit: int) -> DataFrame:
        """Read all rows of the curves with new quotes. Meant for tables with few rows per curve."""
        return self._spans.matching(table.read(before_commit, near=self._spans.rows))


class CurveStore:
    """Stores clean curves, recomputing only the dates that each batch can affect."""

    def __init__(
        self,
        results: ResultStore,
        manifest: DataFrame,
        grid: TenorGrid,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.quotes = QuoteStore(results, manifest, grid)
        self.table = results.keyed(
            "standing_curves",
            _CURVES_SCHEMA,
            ("obs_date", "curve_id"),
            partitioning=BY_CURVE_AND_MONTH,
        )
        self._grid = grid
        self._settings = settings

    def merge(self, messages: DataFrame, commit: int) -> RecomputeRange:
        """Merge a batch of feed messages, updating later forward fills and dropped dates."""
        new_quotes = self.quotes.merge(messages, commit)
        num_context_dates = max(self._settings.fill_limit, 2)
        recompute_range = RecomputeRange(
            new_quotes, self.table, commit, num_context_dates
        )
        quotes = recompute_range.read_with_context(self.quotes.table)
        recomputed_curves = recompute_range.changed(
            clean_curves(quotes, self._grid, self._settings)
        )
        self.table.replace(
            recompute_range.read_changed(self.table, commit), recomputed_curves, commit
        )
        return recompute_range

    def refresh(self, messages: DataFrame) -> DataFrame:
        """Apply the next batch, and return the cells that it inserted, updated or deleted."""
        commit = self.table.next_commit()
        self.merge(messages, commit)
        changes = self.table.changes(commit)
        previous_curves = self.table.read(commit, near=changes).join(
            changes, self.table.key, "left_semi"
        )
        return diff_curves(previous_curves, changes.where("NOT is_removed"), self._grid)
