"""Portfolio P&L under many curve moves, aggregated across all curves and position batches.

One row per move would shuffle a thousand times more rows, so P&L is summed as vectors: first
map-side in the pricing task, and then by portfolio. Only large portfolios go through an
intermediate salted aggregation, which leaves them with at most one partial sum per salt.
"""

from collections import OrderedDict
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenorwise.functions.arrow import split_to_list_array
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.bulk_repricing import (
    PricedBatch,
    batch_positions_by_curve,
    price_batch,
)
from tenorwise.operators.positions import PORTFOLIO_KEY
from tenorwise.plans.joins import SALT_COLUMN, HotKeys, Lookup, row_salt_hash
from tenorwise.plans.lineage import checkpoint

# Size of a pricing task's LRU cache of partial sums. Large portfolios recur often and stay cached.
OPEN_PORTFOLIOS = 2000
ROWS_PER_BATCH = 256

# Spark sends Python up to 10,000 rows per Arrow batch, and each row here holds a full history. One
# batch can therefore span the whole partition, so tasks must take fewer positions than usual.
POSITIONS_PER_TASK = 100_000

_SERIES_SCHEMA = (
    "portfolio_id long, moves array<int>, counts array<long>, pnl array<double>"
)
# Vectors are shuffled as binary, which Spark does not need to convert. Move IDs are delta-encoded,
# so they compress to almost nothing.
_PARTIAL_SERIES_SCHEMA = "portfolio_id long, moves binary, counts binary, pnl binary"
_NUMPY_DTYPES = {"moves": "<i4", "counts": "<i8", "pnl": "<f8"}

RecordBatches = Iterator[pa.RecordBatch]


class PnlSeries(NamedTuple):
    """A portfolio's ``pnl`` by ascending ``moves``. ``counts`` may be a single value if constant."""

    portfolio: int
    moves: np.ndarray
    counts: np.ndarray
    pnl: np.ndarray

    def in_full(self) -> tuple[np.ndarray, ...]:
        """Return ``moves``, ``counts`` and ``pnl`` broadcast to the same length."""
        return np.broadcast_arrays(self.moves, self.counts, self.pnl)


def _iter_series(priced_batch: PricedBatch) -> Iterator[PnlSeries]:
    portfolios = priced_batch.portfolios.tolist()
    counts = priced_batch.counts[:, None]
    for portfolio, count, pnl in zip(portfolios, counts, priced_batch.pnl):
        yield PnlSeries(portfolio, priced_batch.moves, count, pnl.copy())


def _add(left: PnlSeries, right: PnlSeries) -> PnlSeries:
    """Sum two series over the union of their moves."""
    moves, counts, pnl = map(np.concatenate, zip(left.in_full(), right.in_full()))
    min_move = moves.min()
    counts = np.bincount(moves - min_move, counts)
    pnl = np.bincount(moves - min_move, pnl)
    nonzero_bins = np.flatnonzero(counts)
    return PnlSeries(
        left.portfolio, nonzero_bins + min_move, counts[nonzero_bins], pnl[nonzero_bins]
    )


def _sum_by_portfolio(
    partials: Iterator[PnlSeries], capacity: int
) -> Iterator[PnlSeries]:
    """Sum series by portfolio, flushing the least recently used when ``capacity`` is exceeded."""
    cache: OrderedDict[int, PnlSeries] = OrderedDict()
    for series in partials:
        acc = cache.pop(series.portfolio, None)
        cache[series.portfolio] = series if acc is None else _add(acc, series)
        if len(cache) > capacity:
            yield cache.popitem(last=False)[1]
    yield from cache.values()


def _sums(batches: RecordBatches) -> Iterator[PnlSeries]:
    """Merge the partial sums in a partition, which must be sorted by portfolio."""
    column_names = [*PORTFOLIO_KEY, *_NUMPY_DTYPES]
    rows = (
        row for batch in batches for row in zip(*batch.select(column_names).columns)
    )
    return _sum_by_portfolio((_deserialize_series(*row) for row in rows), capacity=1)


def _deserialize_series(portfolio: pa.Scalar, *binary_vectors: pa.Scalar) -> PnlSeries:
    """Deserialize one row of a batch, using zero-copy reads of its Arrow buffers."""
    buffers = (vector.as_buffer() for vector in binary_vectors)
    move_deltas, counts, pnl = map(np.frombuffer, buffers, _NUMPY_DTYPES.values())
    return PnlSeries(portfolio.as_py(), move_deltas.cumsum(), counts, pnl)


def _to_binary_batches(series: Iterator[PnlSeries]) -> RecordBatches:
    for chunk in batched(series, ROWS_PER_BATCH):
        portfolios, moves, *value_columns = zip(*chunk)
        columns = [
            np.ediff1d(vector, to_begin=vector[:1]) for vector in moves
        ], *value_columns
        binary_columns = {
            name: [vector.astype(dtype, copy=False).tobytes() for vector in column]
            for (name, dtype), column in zip(_NUMPY_DTYPES.items(), columns)
        }
        yield pa.record_batch({"portfolio_id": portfolios, **binary_columns})


def _to_array_batches(series: Iterator[PnlSeries]) -> RecordBatches:
    for chunk in batched(series, ROWS_PER_BATCH):
        lengths = np.array([len(row.moves) for row in chunk])
        array_columns = {
            name: split_to_list_array(
                pa.array(np.concatenate(column).astype(dtype)), lengths
            )
            for (name, dtype), column in zip(
                _NUMPY_DTYPES.items(), zip(*map(PnlSeries.in_full, chunk))
            )
        }
        yield pa.record_batch(
            {"portfolio_id": [row.portfolio for row in chunk], **array_columns}
        )


def _compute_partial_sums(
    positions: DataFrame,
    curves: DataFrame | Lookup,
    grid: TenorGrid,
    mix: np.ndarray | None,
) -> tuple[DataFrame, HotKeys]:
    """Return the map-side partial sums from the pricing tasks and the hot keys of ``positions``."""

    def reprice_partition(batches: RecordBatches) -> RecordBatches:
        rows = (row for batch in batches for row in batch.to_struct_array())
        priced_batches = (price_batch(row, grid.years, mix) for row in rows)
        partials = (
            series
            for priced_batch in priced_batches
            for series in _iter_series(priced_batch)
        )
        return _to_binary_batches(_sum_by_portfolio(partials, OPEN_PORTFOLIOS))

    position_batches, hot_keys = batch_positions_by_curve(
        positions, curves, rows_per_task=POSITIONS_PER_TASK
    )
    return (
        position_batches.mapInArrow(reprice_partition, _PARTIAL_SERIES_SCHEMA),
        hot_keys,
    )


def compute_salted_sums(
    positions: DataFrame,
    curves: DataFrame | Lookup,
    grid: TenorGrid,
    mix: np.ndarray | None = None,
) -> DataFrame:
    """Pre-aggregate by portfolio and salt: one row per portfolio, or several for a large one."""
    partial_sums, hot_keys = _compute_partial_sums(positions, curves, grid, mix)
    return (
        hot_keys.scatter(partial_sums, PORTFOLIO_KEY, row_salt_hash("pnl"))
        .repartition(hot_keys.tasks, *PORTFOLIO_KEY, SALT_COLUMN)
        .sortWithinPartitions(*PORTFOLIO_KEY)
        .mapInArrow(
            lambda batches: _to_binary_batches(_sums(batches)), _PARTIAL_SERIES_SCHEMA
        )
    )


def compute_portfolio_series(
    positions: DataFrame,
    curves: DataFrame | Lookup,
    grid: TenorGrid,
    mix: np.ndarray | None = None,
) -> DataFrame:
    """Return one row per portfolio with its P&L under every move defined for any of its curves.

    ``moves`` is sorted ascending. For each move, the parallel arrays ``counts`` and ``pnl`` hold
    the number of positions whose curve has that move and their total P&L.
    """
    curves = Lookup.of(curves, CURVE_KEY)
    hot_keys = HotKeys(positions, PORTFOLIO_KEY, rows_per_task=POSITIONS_PER_TASK)
    with_salt_counts = hot_keys.with_parts(positions, PORTFOLIO_KEY, "parts")
    salted_sums = checkpoint(
        compute_salted_sums(with_salt_counts.where("parts > 1"), curves, grid, mix)
    )
    unsalted_sums, _ = _compute_partial_sums(
        with_salt_counts.where("parts = 1"), curves, grid, mix
    )
    return (
        unsalted_sums.union(salted_sums)
        .repartition(hot_keys.tasks, *PORTFOLIO_KEY)
        .sortWithinPartitions(*PORTFOLIO_KEY)
        .mapInArrow(lambda batches: _to_array_batches(_sums(batches)), _SERIES_SCHEMA)
    )
