"""Yield volatility: rolling estimates, market-wide percentiles and GARCH(1,1) forecasts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, count, expr, row_number, year

from tenorwise.functions.arrow import to_struct_array
from tenorwise.functions.numbers import collect_sorted_list
from tenorwise.grid import TenorGrid
from tenorwise.plans.sizing import spread

# Upper bound on alpha + beta, which keeps the variance process stationary.
MAX_PERSISTENCE = 0.999

# Initial search grids for beta and the alpha share, denser towards both ends of their range.
COARSE_BETAS = np.concatenate(
    [[0], 1 / (1 + np.exp(np.linspace(5, -6.5, 38))), [MAX_PERSISTENCE]]
)
COARSE_SHARES = np.concatenate([[0], 1 / (1 + np.exp(np.linspace(8, -6, 14))), [1]])

_FORECAST_COLUMNS = ("long_run_sigma", "alpha", "beta", "log_likelihood", "next_sigma")


def compute_rolling_volatility(
    changes: DataFrame, grid: TenorGrid, window: int = 60, decay: float = 0.94
) -> DataFrame:
    """Compute each tenor's daily volatility in basis points, over ``window`` dates and as an EWMA.

    The EWMA is a running sum of squares, each divided by its decay factor, with the sum rescaled
    at the end. The scaling would overflow on a long history, so it restarts in blocks, each
    carrying over the previous block's final value. Older data has decayed by a factor of 1e-100.
    """
    block_size = max(int(math.log(1e-100) / math.log(decay)), 1)
    curve_window = "PARTITION BY curve_id ORDER BY obs_date"
    block_window = (
        "PARTITION BY curve_id, block ORDER BY obs_date ROWS UNBOUNDED PRECEDING"
    )
    rolling_vol_sql = f"""if(step < {window - 1}, NULL,
        100 * stddev_samp(changes[{{i}}]) OVER ({curve_window} ROWS {window - 1} PRECEDING))"""
    block_variance_sql = f"fade * sum(weight * changes[{{i}}] * changes[{{i}}] / fade) OVER ({block_window})"
    carryover_sql = f"""last(if(age = {block_size}, faded, NULL), true)
        OVER ({curve_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    ewma_vol_sql = "100 * sqrt(faded[{i}] + fade * coalesce(carried[{i}], 0))"
    indexed_changes = changes.withColumn(
        "step",
        row_number().over(Window.partitionBy("curve_id").orderBy("obs_date")) - 1,
    ).selectExpr(
        "*",
        f"step div {block_size} AS block",
        f"step % {block_size} + 1 AS age",
        f"pow({decay}D, age) AS fade",
        f"if(step = 0, 1, 1 - {decay}D) AS weight",
    )
    volatility = (
        indexed_changes.withColumn("plain", grid.array(rolling_vol_sql))
        .withColumn("faded", grid.array(block_variance_sql))
        .withColumn("carried", expr(carryover_sql))
        .withColumn("fading", grid.array(ewma_vol_sql))
    )
    id_columns = ("curve_id", "tenor", "obs_date")
    return grid.unpack(
        volatility, *id_columns, window_vol_bps="plain", weighted_vol_bps="fading"
    )


def estimate_market_percentiles(changes: DataFrame, grid: TenorGrid) -> DataFrame:
    """Estimate percentiles of changes across all curves in basis points, per tenor and year.

    These groups grow with the number of curves, so they are summarised with mergeable sketches.
    The rank error is about 0.0002.
    """
    quantiles = {
        "p01_bps": 0.01,
        "p05_bps": 0.05,
        "p50_bps": 0.5,
        "p95_bps": 0.95,
        "p99_bps": 0.99,
    }
    percentiles_sql = f"percentile_approx(100 * changes[{{i}}], array{tuple(quantiles.values())}, 5000)"
    yearly_stats = changes.groupBy(year("obs_date").alias("obs_year")).agg(
        count("*").alias("change_count"), grid.array(percentiles_sql).alias("by_tenor")
    )
    base_columns = ("tenor", "obs_year", "change_count")
    return grid.unpack(yearly_stats, *base_columns, found="by_tenor").selectExpr(
        *base_columns,
        *[f"found[{index}] AS {name}" for index, name in enumerate(quantiles)],
    )


def _compute_decayed_sums(shocks: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Return, per beta, the decayed sum of prior shocks at each step and one step past the end."""
    decayed_sums = np.tile(np.concatenate([[0.0], shocks]), (len(betas), 1))
    lag = 1
    while lag < len(shocks):
        decayed_sums[:, lag:] += betas[:, None] ** lag * decayed_sums[:, :-lag]
        lag *= 2
    return decayed_sums


def _search_grid(squares: np.ndarray, betas: np.ndarray, alpha_shares: np.ndarray):
    """Return, per beta, the best index in its row of ``alpha_shares`` and the log-likelihood there.

    ``squares`` must have mean 1. An alpha share is alpha as a fraction of the remaining
    persistence, ``MAX_PERSISTENCE - beta``.
    """
    best_indices = np.empty(len(betas), dtype=int)
    max_log_liks = np.empty(len(betas))
    for row, decayed_sums in enumerate(
        _compute_decayed_sums(squares - 1, betas)[:, :-1]
    ):
        variance = 1 + np.outer(
            alpha_shares[row] * (MAX_PERSISTENCE - betas[row]), decayed_sums
        )
        log_liks = -0.5 * (np.log(variance) + squares / variance).sum(axis=1)
        best_indices[row], max_log_liks[row] = log_liks.argmax(), log_liks.max()
    return best_indices, max_log_liks


def _refine_grid(points: np.ndarray, best_index: int, num_points: int) -> np.ndarray:
    """Return ``num_points`` points spanning the best point's neighbours, including that point."""
    low = points[max(best_index - 1, 0)]
    high = points[min(best_index + 1, len(points) - 1)]
    return np.sort(
        np.append(np.linspace(low, high, num_points - 1), points[best_index])
    )


def _profile_likelihood(
    squares: np.ndarray, betas: np.ndarray, grids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each beta's best alpha and log-likelihood after ``grids`` rounds of grid search."""
    alpha_shares = np.tile(COARSE_SHARES, (len(betas), 1))
    for _ in range(grids):
        best_indices, log_liks = _search_grid(squares, betas, alpha_shares)
        best_shares = alpha_shares[np.arange(len(betas)), best_indices]
        alpha_shares = np.array(
            [
                _refine_grid(row, index, 9)
                for row, index in zip(alpha_shares, best_indices)
            ]
        )
    return best_shares * (MAX_PERSISTENCE - betas), log_liks


def fit_garch(scores: np.ndarray) -> tuple[float, ...]:
    """Fit GARCH(1,1) by maximum likelihood, with the long-run variance fixed at the mean square.

    The likelihood can be multimodal, so every local maximum on a coarse beta grid is refined.
    """
    long_run_variance = np.mean(scores**2)
    squares = scores**2 / long_run_variance
    log_liks = np.pad(
        _profile_likelihood(squares, COARSE_BETAS, grids=4)[1],
        1,
        constant_values=-np.inf,
    )

    candidates = []
    for best_index in np.flatnonzero(
        (log_liks[1:-1] > log_liks[:-2]) & (log_liks[1:-1] >= log_liks[2:])
    ):
        betas = COARSE_BETAS
        for grids in (4, 5, 7):
            betas = _refine_grid(betas, best_index, 9)
            alphas, refined_log_liks = _profile_likelihood(squares, betas, grids)
            best_index = refined_log_liks.argmax()
        candidates.append(
            (refined_log_liks[best_index], alphas[best_index], betas[best_index])
        )

    best_log_lik, alpha, beta = max(candidates)
    next_variance_ratio = (
        1 + alpha * _compute_decayed_sums(squares - 1, np.array([beta]))[0, -1]
    )
    log_likelihood = best_log_lik - 0.5 * len(scores) * np.log(long_run_variance)
    return (
        np.sqrt(long_run_variance),
        alpha,
        beta,
        log_likelihood,
        np.sqrt(long_run_variance * next_variance_ratio),
    )


def forecast_volatility(scores: DataFrame, min_scores: int = 60) -> DataFrame:
    """Fit GARCH(1,1) to each component's scores and forecast its sigma for the next date."""

    @arrow_udf(", ".join(f"{name} double" for name in _FORECAST_COLUMNS))
    def forecast_udf(histories: pa.Array) -> pa.Array:
        models = np.array(
            [fit_garch(history.values.to_numpy()) for history in histories]
        )
        return to_struct_array(**dict(zip(_FORECAST_COLUMNS, models.T)))

    return (
        spread(scores, "curve_id", "pc")
        .groupBy("curve_id", "pc")
        .agg(
            count("*").alias("score_count"),
            collect_sorted_list("score", "obs_date").alias("history"),
        )
        .where(col("score_count") >= min_scores)
        .withColumn("model", forecast_udf("history"))
        .select("curve_id", "pc", "score_count", "model.*")
    )
