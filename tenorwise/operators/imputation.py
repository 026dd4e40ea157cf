"""Regression imputation of missing yields from same-day changes in the curve's other tenors."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    get,
    lag,
    posexplode,
    sort_array,
    struct,
)

from tenorwise.functions.arrow import matrix_to_list_array, list_array_to_matrix
from tenorwise.grid import TenorGrid

# A change more than this many percentage points from the day's median change is an outlier.
MAX_JUMP_PCT = 0.3
# Regularisation strength, relative to the data, of the prior that all tenors move in parallel.
SHRINKAGE = 0.01


def solve_regression_weights(gram_matrices: np.ndarray) -> np.ndarray:
    """Regress every tenor on the others, given each curve's Gram matrix of changes.

    Row ``t`` of a curve's result holds the weights that predict tenor ``t``, with zero at index ``t``.
    """
    identity = np.eye(gram_matrices.shape[-1])
    penalty = (
        SHRINKAGE * np.trace(gram_matrices, axis1=1, axis2=2) / len(identity) + 1e-12
    )
    precision = np.linalg.inv(gram_matrices + penalty[:, None, None] * (identity + 1))
    return (
        (identity - 1)
        * precision
        / np.diagonal(precision, axis1=1, axis2=2)[:, :, None]
    )


def _fit_regressions(
    training_df: DataFrame, grid: TenorGrid, min_dates: int
) -> DataFrame:
    """Fit ``weights`` per curve with enough dates, excluding days with a stale or outlier tenor."""
    num_tenors = len(grid)

    @arrow_udf("array<double>")
    def fit_weights(upper_triangle: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(num_tenors)
        gram_matrices = np.zeros((len(upper_triangle), num_tenors, num_tenors))
        gram_matrices[:, row_idx, col_idx] = gram_matrices[:, col_idx, row_idx] = (
            list_array_to_matrix(upper_triangle, len(row_idx))
        )
        return matrix_to_list_array(
            solve_regression_weights(gram_matrices).reshape(len(upper_triangle), -1)
        )

    invalid_tenor_count = grid.total(
        f"int(stale[{{i}}] OR abs(changes[{{i}}] - median) > {MAX_JUMP_PCT})"
    )
    products_sql = ", ".join(
        f"sum(if(doubts = 0, changes[{i}] * changes[{j}], 0))"
        for i, j in combinations_with_replacement(range(num_tenors), 2)
    )
    return (
        training_df.withColumn("median", get(sort_array("changes"), num_tenors // 2))
        .withColumn("doubts", invalid_tenor_count)
        .groupBy("curve_id")
        .agg(
            (count("*") + 1).alias("dates"), expr(f"array({products_sql}) AS products")
        )
        .where(col("dates") >= min_dates)
        .select("curve_id", fit_weights("products").alias("weights"))
    )


def impute_yields(
    curves: DataFrame, grid: TenorGrid, trained_until: date, min_dates: int = 60
) -> DataFrame:
    """Estimate filled yields (``imputed``) and observed ones from ``trained_until`` on (``test``).

    The estimate is the previous yield plus a change predicted by a per-curve regression on the
    other tenors' changes. Stale or outlier predictors are replaced by the median of those changes.
    The row's own yield is never used, so the test rows give an out-of-sample error to compare with
    forward filling.
    """
    num_tenors = len(grid)
    date_window = Window.partitionBy("curve_id").orderBy("obs_date")
    daily_changes = (
        curves.withColumn("before", lag(struct("yields", "filled")).over(date_window))
        .where("before IS NOT NULL")
        .withColumns(
            {
                "changes": grid.array("yields[{i}] - before.yields[{i}]"),
                "stale": grid.array("filled[{i}] OR before.filled[{i}]"),
                "is_training": col("obs_date") < trained_until,
            }
        )
    )
    predictor_sql = f"""if({{i}} = slot OR stale[{{i}}] OR abs(changes[{{i}}] - median) > {MAX_JUMP_PCT},
                     median, changes[{{i}}])"""
    predicted_change = grid.total(
        f"weights[{num_tenors} * slot + {{i}}] * {predictor_sql}"
    )
    other_changes = sort_array(
        grid.array("if({i} = slot, NULL, changes[{i}])"), asc=False
    )
    median = expr(
        f"(others[{(num_tenors - 2) // 2}] + others[{(num_tenors - 1) // 2}]) / 2"
    )
    return (
        daily_changes.join(
            _fit_regressions(daily_changes.where("is_training"), grid, min_dates),
            "curve_id",
        )
        .select("*", posexplode(grid.array("'{tenor}'")).alias("slot", "tenor"))
        .where("filled[slot] OR NOT is_training")
        .withColumn("others", other_changes)
        .withColumn("median", median)
        .withColumn("change", predicted_change)
        .selectExpr(
            "curve_id",
            "obs_date",
            "tenor",
            "if(filled[slot], 'imputed', 'test') AS row_role",
            "before.yields[slot] AS previous_pct",
            "if(filled[slot], NULL, yields[slot]) AS actual_pct",
            "previous_pct + change AS estimate_pct",
        )
    )
