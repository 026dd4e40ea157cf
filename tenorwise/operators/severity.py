"""Plausibility of user-defined scenarios, based on the factor model and each curve's history."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr, flatten, sort_array

from tenorwise.functions.arrow import split_to_list_array, to_struct_array, to_vectors
from tenorwise.functions.numbers import collect_sorted_list
from tenorwise.grid import TenorGrid
from tenorwise.operators.stress import StressScenarios

# Fraction of a scenario that a move must cover to reach it; just below 1 to allow for rounding.
FULL_REACH_THRESHOLD = 1 - 1e-9

_FACTORS = ("level", "slope", "curvature")


def compute_scenario_severity(
    curves: DataFrame, model: DataFrame, scenarios: StressScenarios, grid: TenorGrid
) -> DataFrame:
    """Compute severity metrics for every scenario on every curve with three factors in ``model``.

    A scenario is scored like a daily move, with each score in its factor's standard deviations.
    ``unexplained_share`` is the fraction of the standardised shift the three factors do not explain.

    The reach of a move between any two clean dates is its projection onto the scenario, as a
    multiple of that scenario. ``max_reach`` is the maximum, and ``fastest_days`` is the fewest days
    in which a move reached the full scenario. An all-zero scenario has 0 sigmas and null for the
    other metrics.
    """
    sorted_history = sort_array(
        collect_list(expr("struct(unix_date(obs_date) AS day, yields)"))
    )
    histories = curves.groupBy("curve_id").agg(sorted_history.alias("history"))
    factors = model.groupBy("curve_id", "scales").agg(
        collect_sorted_list("loadings", "pc").alias("loadings"),
        collect_sorted_list("std_dev", "pc").alias("sigmas"),
    )
    precedents_udf = _make_precedent_finder(len(grid))
    precedents = precedents_udf(
        "history.day", flatten("history.yields"), flatten("scenarios.shift_bps")
    )
    scores = (
        grid.total(f"loadings[{pc}][{{i}}] * z[{{i}}]") for pc in range(len(_FACTORS))
    )
    return (
        scenarios.attach(histories.join(factors, "curve_id"), "curve_id")
        .select(
            "curve_id",
            "scales",
            "loadings",
            "sigmas",
            "scenarios",
            precedents.alias("past"),
        )
        .selectExpr("* EXCEPT (scenarios, past)", "inline(arrays_zip(scenarios, past))")
        .withColumn("z", grid.array("scenarios.shift_bps[{i}] / (100 * scales[{i}])"))
        .withColumns(dict(zip(_FACTORS, scores)))
        .withColumn("squared_size", grid.total("z[{i}] * z[{i}]"))
        .selectExpr(
            "curve_id",
            "scenarios.scenario",
            *(
                f"{name} / sigmas[{pc}] + 0D AS {name}_sigmas"
                for pc, name in enumerate(_FACTORS)
            ),
            f"1 - try_divide({' + '.join(f'{name} * {name}' for name in _FACTORS)}, squared_size)"
            " AS unexplained_share",
            "past.max_reach",
            "int(past.fastest_days) AS fastest_days",
        )
    )


def _make_precedent_finder(num_tenors: int):
    """Build an Arrow UDF that finds precedents in a curve's history for each shift in a batch."""

    @arrow_udf("array<struct<max_reach double, fastest_days double>>")
    def precedents_udf(days: pa.Array, yields: pa.Array, shifts: pa.Array) -> pa.Array:
        results = [
            find_precedents(
                dates,
                history.reshape(-1, num_tenors),
                shift_batch.reshape(-1, num_tenors),
            )
            for dates, history, shift_batch in zip(
                *map(to_vectors, (days, yields, shifts))
            )
        ]
        metrics = np.hstack([np.empty((2, 0)), *results])
        max_reach, fastest_days = (
            pa.array(row, mask=~np.isfinite(row)) for row in metrics
        )
        counts = np.array([result.shape[1] for result in results])
        return split_to_list_array(
            to_struct_array(max_reach=max_reach, fastest_days=fastest_days), counts
        )

    return precedents_udf


def find_precedents(
    days: np.ndarray, yields: np.ndarray, shifts_bps: np.ndarray
) -> np.ndarray:
    """Return each shift's maximum reach and the fewest days to reach it, or non-finite if none.

    Reach is the difference between two dates' projections, so date pairs are never enumerated.
    """
    with np.errstate(all="ignore"):
        projections = (
            100 * (yields - yields[0]) @ shifts_bps.T / (shifts_bps**2).sum(axis=1)
        )
        reaches = projections[1:] - np.minimum.accumulate(projections)[:-1]
    start_indices = _find_last_index_at_most(
        projections, projections - FULL_REACH_THRESHOLD
    )
    elapsed_days = np.where(
        start_indices >= 0, days[:, None] - days[start_indices], np.inf
    )
    return np.stack([reaches.max(axis=0, initial=-np.inf), elapsed_days.min(axis=0)])


def _find_last_index_at_most(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row and column, return the last earlier row with a value at most its bound, or -1.

    Uses binary lifting over a sparse table of range minima: each row skips back over blocks of
    halving length whose minimum exceeds the bound.
    """
    sparse_table = [values]
    while (length := 1 << len(sparse_table) - 1) < len(values):
        previous_minima = sparse_table[-1]
        merged_minima = np.minimum(previous_minima[length:], previous_minima[:-length])
        sparse_table.append(np.vstack([previous_minima[:length], merged_minima]))
    indices = np.broadcast_to(np.arange(len(values))[:, None] - 1, values.shape)
    for power, block_minima in reversed(list(enumerate(sparse_table))):
        has_match = np.take_along_axis(block_minima, indices, axis=0) <= bounds
        indices = np.where(has_match, indices, np.maximum(indices - (1 << power), -1))
    return indices
