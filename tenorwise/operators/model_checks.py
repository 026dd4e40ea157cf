"""Factor model diagnostics: residuals, P&L errors and sampling error."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    covar_samp,
    flatten,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    stddev_samp,
    unix_date,
)

from tenorwise.functions.arrow import (
    split_to_list_array,
    matrix_to_list_array,
    list_array_to_matrix,
    to_struct_array,
)
from tenorwise.functions.numbers import collect_sorted_list
from tenorwise.grid import TenorGrid
from tenorwise.operators.factors import MIN_EIGENVALUE, MIN_SCALE
from tenorwise.operators.portfolio_series import compute_portfolio_series
from tenorwise.operators.repricing import CENT
from tenorwise.operators.scenarios import compute_one_sigma_shifts
from tenorwise.plans.sizing import spread

# Rolling residual sums get no z-score unless their standard deviation, in bps, exceeds this.
MIN_RESIDUAL_SPREAD = 1e-6

RESAMPLE_BATCH_SIZE = 250


def rank_rich_cheap_tenors(
    residuals: DataFrame, grid: TenorGrid, days: int = 20, min_dates: int = 60
) -> DataFrame:
    """Rank each curve's tenors by the absolute z-score of their residual sum over the last ``days``.

    The sum is compared with all rolling sums of the same window length. A tenor is ``cheap`` if its
    yield has risen by more than the factors explain, and ``rich`` if by less.
    """
    date_window = Window.partitionBy("curve_id", "tenor").orderBy("obs_date")
    tenor_ord = array_position(lit(list(grid.labels)), col("tenor"))
    rank_window = Window.partitionBy("curve_id").orderBy(
        F.abs("z_score").desc(), tenor_ord
    )
    return (
        residuals.withColumn("date_no", row_number().over(date_window))
        .withColumn(
            "run_bps", F.sum("residual_bps").over(date_window.rowsBetween(1 - days, 0))
        )
        .where(col("date_no") >= days)
        .groupBy("curve_id", "tenor")
        .agg(
            F.max("date_no").alias("dates"),
            F.max("obs_date").alias("as_of_date"),
            max_by("run_bps", "obs_date").alias("accumulated_bps"),
            avg("run_bps").alias("mean_bps"),
            stddev_samp("run_bps").alias("std_bps"),
        )
        .where(col("dates") >= min_dates)
        .selectExpr(
            "* EXCEPT (dates)",
            f"""if(std_bps > {MIN_RESIDUAL_SPREAD},
                   (accumulated_bps - mean_bps) / std_bps, NULL) AS z_score""",
            "CASE WHEN z_score > 0 THEN 'cheap' WHEN z_score < 0 THEN 'rich' END AS side",
        )
        .withColumn("place", row_number().over(rank_window))
    )


def compute_model_errors(
    positions: DataFrame, base: DataFrame, residuals: DataFrame, grid: TenorGrid
) -> DataFrame:
    """Compare each portfolio's P&L under actual daily curve moves with its P&L under fitted moves.

    Both are full repricings, computed in one pass over the positions. The error (``miss``) is
    actual minus model, and ``worst_miss`` is the model's largest overstatement of a day's P&L.
    """
    epoch_day = unix_date("obs_date")
    histories = (
        residuals.groupBy("curve_id", "obs_date")
        .agg(array(grid.pack("change_bps"), grid.pack("fitted_bps")).alias("moves_bps"))
        .withColumn("move_ids", array(epoch_day * 2, epoch_day * 2 + 1))
        .groupBy("curve_id")
        .agg(
            *(
                flatten(collect_sorted_list(name, "obs_date")).alias(name)
                for name in ("move_ids", "moves_bps")
            )
        )
        .join(base, "curve_id")
    )
    return (
        compute_portfolio_series(positions, histories, grid)
        .selectExpr(
            "portfolio_id", "pnl", "explode(sequence(0, size(pnl) - 1, 2)) AS at"
        )
        .selectExpr(
            "*", "pnl[at] AS actual", "pnl[at + 1] AS model", "actual - model AS miss"
        )
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("date_count"),
            *(
                stddev_samp(name).alias(f"{name}_sigma")
                for name in ("actual", "model", "miss")
            ),
            covar_samp("actual", "model").alias("covariance"),
            F.min("miss").alias("least_miss"),
        )
        .selectExpr(
            "* EXCEPT (covariance, least_miss)",
            f"""if(actual_sigma > {CENT}D,
                   1 - pow(miss_sigma / actual_sigma, 2), NULL) AS explained_share""",
            f"""if(least(actual_sigma, model_sigma) > {CENT}D,
                   covariance / actual_sigma / model_sigma, NULL) AS correlation""",
            "0 - least_miss AS worst_miss",
        )
    )


def compute_bootstrap_shifts(
    changes: np.ndarray, loadings: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute one-sigma shifts by resample, component and tenor, dropping degenerate resamples.

    Each row of ``counts`` holds the number of times each date in ``changes`` is drawn. The sign of
    each component is aligned with its original ``loadings``.
    """
    num_dates, num_tenors = changes.shape
    # Centre on the median so a tenor that is constant on all sampled dates has exactly zero variance.
    centred = changes - np.median(changes, axis=0)
    outer_products = (centred[:, :, None] * centred[:, None, :]).reshape(num_dates, -1)
    weights = counts / num_dates
    means = weights @ centred
    covariance = (weights @ outer_products).reshape(-1, num_tenors, num_tenors) - means[
        :, :, None
    ] * means[:, None]
    std_dev = np.sqrt(covariance.diagonal(axis1=1, axis2=2).clip(0))
    scale = np.where(std_dev < MIN_SCALE, 1, std_dev)[:, None, :]
    correlation = np.nan_to_num(covariance / scale / scale.mT, posinf=0, neginf=0)

    eigvals, eigvecs = np.linalg.eigh(correlation)
    eigvals = eigvals[:, : -len(loadings) - 1 : -1]
    eigvecs = eigvecs.mT[:, : -len(loadings) - 1 : -1]
    signs = np.where((eigvecs * loadings).sum(axis=2) < 0, -1, 1)
    signed_sigmas = signs * np.sqrt(eigvals.clip(0) * num_dates / (num_dates - 1))
    return (100 * eigvecs * signed_sigmas[:, :, None] * scale)[
        eigvals[:, -1] > MIN_EIGENVALUE
    ]


def compute_shock_bands(
    changes: DataFrame,
    model: DataFrame,
    grid: TenorGrid,
    confidence: float = 0.9,
    resamples: int = 1000,
    min_dates: int = 60,
) -> DataFrame:
    """Return each one-sigma shift with its bootstrap confidence interval.

    The model is refitted on dates sampled with replacement. A resample is stored as weights over
    the curve's history, so no rows are copied. Seeding by curve ID makes reruns deterministic.
    """
    num_tenors = len(grid)
    tail_probability = (1 - confidence) / 2

    def compute_curve_band(
        curve_id: pa.Scalar, history: pa.Scalar, loadings: pa.Scalar
    ) -> np.ndarray:
        history, loadings = list_array_to_matrix(
            history.values, num_tenors
        ), list_array_to_matrix(loadings.values, num_tenors)
        rng = np.random.default_rng(list(hashlib.sha256(curve_id.as_buffer()).digest()))
        probabilities = np.full(len(history), 1 / len(history))
        shifts = [
            compute_bootstrap_shifts(
                history,
                loadings,
                rng.multinomial(len(history), probabilities, batch_size),
            )
            for batch_size in np.diff(
                [*range(0, resamples, RESAMPLE_BATCH_SIZE), resamples]
            )
        ]
        return np.quantile(
            np.concatenate(shifts), [tail_probability, 1 - tail_probability], axis=0
        )

    @arrow_udf("array<struct<low array<double>, high array<double>>>")
    def compute_bands(
        curve_ids: pa.Array, histories: pa.Array, loadings: pa.Array
    ) -> pa.Array:
        low, high = np.concatenate(
            list(map(compute_curve_band, curve_ids, histories, loadings)), axis=1
        )
        component_bands = to_struct_array(
            low=matrix_to_list_array(low), high=matrix_to_list_array(high)
        )
        return split_to_list_array(component_bands, loadings.value_lengths().to_numpy())

    curve_loadings = model.groupBy("curve_id").agg(
        collect_sorted_list("loadings", "pc").alias("loadings")
    )
    bands = (
        spread(changes, "curve_id")
        .groupBy("curve_id")
        .agg(collect_sorted_list("changes", "obs_date").alias("history"))
        .where(size("history") >= min_dates)
        .join(curve_loadings, "curve_id")
        .join(compute_one_sigma_shifts(model, grid), "curve_id")
        .select(
            "curve_id",
            "sigma_bps",
            posexplode(compute_bands("curve_id", "history", "loadings")),
        )
    )
    array_columns = {
        "shift_bps": "sigma_bps[pos]",
        "low_bps": "col.low",
        "high_bps": "col.high",
    }
    return grid.unpack(bands, "curve_id", "pos + 1 AS pc", "tenor", **array_columns)
