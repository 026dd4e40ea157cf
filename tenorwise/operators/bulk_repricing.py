"""Full repricing of positions under hundreds or thousands of curve scenarios.

One row per position and scenario would be far too many rows. Instead, positions are partitioned by
curve and portfolio and split into batches of bounded size, so a large curve or portfolio simply
spans more batches and tasks. Each batch is joined to its curve's scenarios once, repriced as a
matrix, and reduced to one P&L vector per portfolio.

``curves`` always holds the base ``yields`` and ``moves_bps``, one shift array per scenario.
Scenarios are numbered from 0, unless ``move_ids`` gives their IDs as ascending integers. If a
matrix ``mix`` is given, each row defines a linear combination of ``moves_bps``, and these
combinations are applied instead.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tenorwise.functions.arrow import split_to_list_array, list_array_to_matrix
from tenorwise.functions.bonds import (
    BASIS_POINT,
    compute_unit_premiums,
    with_coupon_schedule,
)
from tenorwise.functions.interpolation import build_interpolation_matrix
from tenorwise.functions.numbers import sum_columns
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.positions import repartition_positions, has_valid_terms
from tenorwise.plans.joins import ROWS_PER_TASK, SALT_COLUMN, HotKeys, Lookup

BUNDLE_POSITIONS = 2048

# Position-by-scenario cells priced at a time, small enough to fit in the CPU cache.
MAX_BLOCK_CELLS = 16_000

_TERM_COLUMNS = (
    "portfolio_id",
    "maturity_years",
    "notional",
    "coupon_rate",
    "frequency",
    "periods",
)
_PARTIAL_RESULT_SCHEMA = "portfolio_id long, position_count long, dv01 double, moves array<int>, pnl array<double>"


class PricedBatch(NamedTuple):
    """A batch's sorted ``portfolios``, their totals, and their ``pnl`` per scenario in ``moves``."""

    portfolios: np.ndarray
    is_whole: np.ndarray
    counts: np.ndarray
    dv01: np.ndarray
    moves: np.ndarray
    pnl: np.ndarray


def batch_positions_by_curve(
    positions: DataFrame,
    curves: DataFrame | Lookup,
    keys: Sequence[str] = CURVE_KEY,
    rows_per_task: int = ROWS_PER_TASK,
) -> tuple[DataFrame, HotKeys]:
    """Batch the ``terms`` of valid positions and attach each curve's ``keys`` and scenarios.

    Positions are shuffled once. Only a batch's first and last portfolios, and those split because
    of their size, can span multiple batches. Also returns the hot curve and portfolio keys.
    """
    valid_positions = positions.where(has_valid_terms() & col("curve_id").isNotNull())
    partitioned, hot_keys = repartition_positions(valid_positions, rows_per_task)
    position_window = Window.partitionBy(*CURVE_KEY, SALT_COLUMN).orderBy(
        "portfolio_id", "position_id"
    )
    batches = (
        with_coupon_schedule(partitioned)
        .withColumn(
            "bundle", ceil(row_number().over(position_window) / BUNDLE_POSITIONS)
        )
        .groupBy(*CURVE_KEY, SALT_COLUMN, "bundle")
        .agg(collect_list(struct(*_TERM_COLUMNS, "is_split")).alias("terms"))
    )
    joined = Lookup.of(curves, CURVE_KEY).join_salted(batches, hot_keys)
    array_columns = [
        name for name in ("yields", "moves_bps", "move_ids") if name in joined.columns
    ]
    return (
        joined.where("moves_bps IS NOT NULL").select(*keys, "terms", *array_columns),
        hot_keys,
    )


def price_batch(
    batch: pa.StructScalar, years: tuple[float, ...], mix: np.ndarray | None
) -> PricedBatch:
    """Reprice one row of :func:`batch_positions_by_curve`."""
    shifts = list_array_to_matrix(batch["moves_bps"].values, len(years)) * BASIS_POINT
    shifts = shifts if mix is None else mix @ shifts
    move_ids = (
        batch["move_ids"].values if "move_ids" in batch else np.arange(len(shifts))
    )
    terms = batch["terms"].values.sort(by="portfolio_id")
    portfolio_ids, maturity, notional, coupon_rate, frequency, periods = (
        terms.field(name).to_numpy(zero_copy_only=False) for name in _TERM_COLUMNS
    )
    portfolios, first_rows, portfolio_idx, counts = np.unique_all(portfolio_ids)
    is_complete = ~terms.field("is_split").to_numpy(zero_copy_only=False)[first_rows]
    is_complete[[0, -1]] = False

    weights = build_interpolation_matrix(years, maturity) / frequency[:, None]
    rate = weights @ batch["yields"].values.to_numpy() / 100
    coupon = np.where(np.isnan(coupon_rate), rate, coupon_rate / frequency)
    base_premium = compute_unit_premiums(coupon, rate, periods)
    bumped_premium = compute_unit_premiums(
        coupon, rate + BASIS_POINT / frequency, periods
    )
    dv01 = np.bincount(
        portfolio_idx, np.abs(notional * (bumped_premium - base_premium))
    )

    pnl = np.zeros((len(portfolios), len(shifts)))
    shifts_by_tenor = np.ascontiguousarray(shifts.T)
    chunk_size = max(MAX_BLOCK_CELLS // len(shifts), 1)
    for start in range(0, len(portfolio_idx), chunk_size):
        rows = slice(start, start + chunk_size)
        shocked_rates = rate[rows, None] + weights[rows] @ shifts_by_tenor
        unit_pnl = (
            compute_unit_premiums(
                coupon[rows, None], shocked_rates, periods[rows, None]
            )
            - base_premium[rows, None]
        )
        first, last = portfolio_idx[rows][[0, -1]]
        if first == last:
            pnl[first] += notional[rows] @ unit_pnl
        else:
            offsets = np.searchsorted(portfolio_idx[rows], np.arange(first, last + 1))
            pnl[first : last + 1] += np.add.reduceat(
                notional[rows, None] * unit_pnl, offsets
            )
    return PricedBatch(portfolios, is_complete, counts, dv01, np.int32(move_ids), pnl)


def _worst_candidate_mask(
    pnl: np.ndarray, is_complete: np.ndarray, count: int
) -> np.ndarray:
    """Flag P&L values that could be among a portfolio's ``count`` worst after summing batches."""
    mask = np.ones(pnl.shape, dtype=bool)
    if count < pnl.shape[1]:
        np.put_along_axis(
            mask, np.argpartition(pnl, count, axis=1)[:, count:], False, axis=1
        )
    return mask | ~is_complete[:, None]


def compute_worst_pnl(
    positions: DataFrame,
    curves: DataFrame,
    grid: TenorGrid,
    count: int,
    keys: Sequence[str] = CURVE_KEY,
    mix: np.ndarray | None = None,
) -> DataFrame:
    """Compute ``position_count``, ``dv01`` and the ``count`` worst P&Ls per portfolio and curve.

    The ``worst`` array is sorted ascending. A portfolio contained in one batch emits only its worst
    values; one that may span batches emits all its partial results, which must be summed first.
    """
    (batches, _), key_names = batch_positions_by_curve(positions, curves, keys), list(
        keys
    )
    schema = StructType(
        [*batches.select(*keys).schema, *StructType.fromDDL(_PARTIAL_RESULT_SCHEMA)]
    )

    def reprice_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for row_idx, batch in enumerate(record_batch.to_struct_array()):
                portfolios, is_complete, counts, dv01, move_ids, pnl = price_batch(
                    batch, grid.years, mix
                )
                mask = _worst_candidate_mask(pnl, is_complete, count)
                candidates = (np.broadcast_to(move_ids, pnl.shape)[mask], pnl[mask])
                list_arrays = [
                    split_to_list_array(pa.array(values), mask.sum(axis=1))
                    for values in candidates
                ]
                key_arrays = (
                    record_batch.select(key_names)
                    .take(np.full(len(portfolios), row_idx))
                    .columns
                )
                yield pa.record_batch(
                    [*key_arrays, portfolios, counts, dv01, *list_arrays], schema.names
                )

    group_keys = ("portfolio_id", *keys)
    return (
        batches.mapInArrow(reprice_partition, schema)
        .selectExpr(
            "* EXCEPT (moves, pnl)", "inline(arrays_zip(moves, pnl)) AS (move, pnl)"
        )
        .groupBy(*group_keys, "move")
        .agg(*sum_columns("position_count", "dv01", "pnl"))
        .groupBy(*group_keys)
        .agg(
            F.max("position_count").alias("position_count"),
            F.max("dv01").alias("dv01"),
            F.slice(sort_array(collect_list("pnl")), 1, count).alias("worst"),
        )
    )
