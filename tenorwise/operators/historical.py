"""Historical simulation: reprice current positions under every historical daily curve move."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
    unix_date,
)

from tenorwise.functions.arrow import to_vectors
from tenorwise.functions.bonds import BASIS_POINT, unit_price
from tenorwise.functions.interpolation import interpolate_sql
from tenorwise.functions.numbers import sorted_percentile
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.portfolio_series import compute_portfolio_series
from tenorwise.operators.positions import has_valid_terms
from tenorwise.operators.repricing import CENT
from tenorwise.operators.valuation import with_valuations
from tenorwise.plans.joins import Lookup

# Expected shortfall at 97.5% averages the worst 1 / TAIL_DIVISOR of the dates.
TAIL_DIVISOR = 40

_TAIL_SIZE_SQL = f"int(ceil(size(pnl) / {TAIL_DIVISOR}))"


def build_curve_histories(
    base_curves: DataFrame, changes: DataFrame, grid: TenorGrid
) -> Lookup:
    """Build a lookup of base curves with their daily moves in date order, identified by epoch day."""
    shift_bps = grid.array("100 * changes[{i}]").alias("shift_bps")
    daily_move = struct(unix_date("obs_date").alias("number"), shift_bps)
    moves_by_curve = changes.groupBy("curve_id").agg(
        sort_array(collect_list(daily_move)).alias("days")
    )
    histories = base_curves.join(moves_by_curve, "curve_id", "left").selectExpr(
        "curve_id", "yields", "days.number AS move_ids", "days.shift_bps AS moves_bps"
    )
    return Lookup(histories, CURVE_KEY)


def simulate_history(
    positions: DataFrame, histories: Lookup, grid: TenorGrid
) -> DataFrame:
    """Return one row per portfolio, with its P&L for every date on which one of its curves changed.

    The array ``moves`` holds those dates as ascending epoch days. ``counts`` and ``pnl`` hold the
    count and total P&L of the positions whose curve changed on each date.
    """
    return compute_portfolio_series(positions, histories, grid)


def explode_daily_pnl(simulated: DataFrame) -> DataFrame:
    """Explode the output of :func:`simulate_history` to one row per portfolio and date."""
    exploded = simulated.selectExpr(
        "portfolio_id", "inline(arrays_zip(moves, counts, pnl))"
    )
    return exploded.selectExpr(
        "portfolio_id",
        "date_from_unix_date(moves) AS obs_date",
        "counts AS position_count",
        "pnl AS total_pnl",
    )


def compute_historical_var(simulated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each portfolio's value at risk (VaR), expected shortfall and worst loss.

    Losses are positive. ``passthrough_cols`` are appended to the output unchanged.
    """
    tail_sum_sql = f"aggregate(slice(ascending, 1, {_TAIL_SIZE_SQL}), 0D, (total, one) -> total + one)"
    return simulated.withColumn("ascending", sort_array("pnl")).select(
        "portfolio_id",
        size("ascending").cast("long").alias("date_count"),
        (-sorted_percentile("ascending", 0.05)).alias("var_95"),
        (-sorted_percentile("ascending", 0.01)).alias("var_99"),
        expr(f"-{tail_sum_sql} / {_TAIL_SIZE_SQL} AS shortfall_975"),
        expr("-ascending[0] AS worst_loss"),
        *passthrough_cols,
    )


def compute_shortfall_contributions(
    positions: DataFrame, histories: Lookup, grid: TenorGrid
) -> DataFrame:
    """Compute each position's mean loss on its portfolio's tail dates.

    These contributions sum to the expected shortfall. Positions are repriced a second time on the
    tail dates only, so their daily P&L is never stored. A curve with no change on a tail date gets
    a zero shift.
    """
    tail_dates = simulate_history(positions, histories, grid).selectExpr(
        "portfolio_id",
        f"slice(sort_array(arrays_zip(pnl, moves)), 1, {_TAIL_SIZE_SQL}).moves AS tail",
    )
    valid_positions = positions.where(has_valid_terms())
    with_tail_dates = Lookup(tail_dates, ["portfolio_id"]).join_to(
        valid_positions, "position_id"
    )
    shifted_ytm_sql = (
        f"ytm + coalesce({interpolate_sql('shift_bps')}, 0) * {BASIS_POINT}D"
    )
    return (
        with_valuations(
            histories.join_to(with_tail_dates, "position_id", count_on=valid_positions),
            grid,
        )
        .selectExpr("*", "explode(tail) AS day")
        .selectExpr(
            "*", "get(moves_bps, int(array_position(move_ids, day)) - 1) AS shift_bps"
        )
        .selectExpr("*", f"{shifted_ytm_sql} AS tail_ytm")
        .groupBy("position_id", "portfolio_id")
        .agg(
            expr(
                f"avg(notional * (unit_price - {unit_price('tail_ytm')})) AS contribution"
            )
        )
    )


def compute_rolling_percentiles(
    values: np.ndarray, quantile: float, window: int, warm_up: int
) -> np.ndarray:
    """For each value after ``warm_up``, compute the quantile of up to ``window`` preceding values."""
    padded = np.concatenate([np.full(window, np.inf), values[:-1]])
    sorted_windows = np.sort(sliding_window_view(padded, window)[warm_up:], axis=1)
    rank = quantile * (np.minimum(np.arange(warm_up, len(values)), window) - 1)
    row_idx = np.arange(len(rank))
    lower, upper = (
        sorted_windows[row_idx, round_fn(rank).astype(int)]
        for round_fn in (np.floor, np.ceil)
    )
    return lower + rank % 1 * (upper - lower)


def backtest_var(
    simulated: DataFrame, quantile: float = 0.01, window: int = 250, warm_up: int = 100
) -> DataFrame:
    """Count the dates on which a portfolio's loss exceeded the VaR of the preceding dates.

    Spark would recompute a sliding-window percentile from scratch for every row, so each
    portfolio's series is passed to NumPy as one array.
    """

    @arrow_udf("array<struct<place int, excess double>>")
    def find_breaches(series: pa.Array) -> pa.Array:
        breaches = []
        for pnl in to_vectors(series):
            excess = (
                compute_rolling_percentiles(pnl, quantile, window, warm_up)
                - pnl[warm_up:]
            )
            breaches.append(
                [(idx + warm_up, excess[idx]) for idx in np.flatnonzero(excess > CENT)]
            )
        return pa.array(
            breaches, pa.list_(pa.struct({"place": pa.int32(), "excess": pa.float64()}))
        )

    return (
        simulated.where(size("pnl") > warm_up)
        .withColumn("breaches", find_breaches("pnl"))
        .selectExpr(
            "portfolio_id",
            f"bigint(size(pnl) - {warm_up}) AS test_count",
            "bigint(size(breaches)) AS breach_count",
            "array_max(breaches.excess) AS largest_excess",
            "date_from_unix_date(get(moves, array_max(breaches.place))) AS last_breach_date",
        )
    )
