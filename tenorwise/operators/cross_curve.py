"""Cross-curve analyses: nearest neighbours by correlation and market-wide factors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    element_at,
    expr,
    least,
    lit,
    posexplode,
    row_number,
)

from tenorwise.functions.arrow import matrix_to_list_array, list_array_to_matrix
from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint, checkpoint_measured
from tenorwise.plans.ordering import with_row_number

# Target size of a block's dense score matrix. A task holds two blocks at a time.
BLOCK_BYTES = 32 << 20
MAX_CHUNK_CELLS = 1 << 20
# Correlation is not meaningful if the standard deviation on a pair's common dates is below this.
MIN_DEVIATION = 1e-6

_BLOCK_SCHEMA = "block long, first_day int, last_day int, curves array<string>, days binary, scores binary"
_CORRELATION_SCHEMA = (
    "curve_id string, other_curve_id string, common_dates long, correlation double"
)


def compute_pairwise_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation for every pair of ``left`` and ``right`` rows.

    Each pair uses only the columns present in both rows. NaN marks a missing input value or an
    undefined correlation.
    """
    left_mask, right_mask = (
        np.isfinite(matrix).astype(float) for matrix in (left, right)
    )
    left, right = np.nan_to_num(left), np.nan_to_num(right)
    overlap = left_mask @ right_mask.T
    with np.errstate(all="ignore"):
        mean_left = left @ right_mask.T / overlap
        mean_right = left_mask @ right.T / overlap
        std_left = np.sqrt(left**2 @ right_mask.T / overlap - mean_left**2)
        std_right = np.sqrt(left_mask @ right.T**2 / overlap - mean_right**2)
        covariance = left @ right.T / overlap - mean_left * mean_right
        has_variance = np.minimum(std_left, std_right) > MIN_DEVIATION
        return overlap, np.where(
            has_variance, covariance / (std_left * std_right), np.nan
        )


def _pack_block(points: pa.Table) -> pa.Table:
    """Serialize a block's scores into one row, as a matrix of sorted curves by days."""
    curve_ids = points["curve_id"].unique().sort()
    days, day_idx = np.unique_inverse(points["day"].to_numpy())
    scores = np.full((len(curve_ids), len(days)), np.nan)
    scores[pc.index_in(points["curve_id"], curve_ids).to_numpy(), day_idx] = points[
        "score"
    ].to_numpy()
    return pa.table(
        {
            "block": points["block"][:1],
            "first_day": days[:1],
            "last_day": days[-1:],
            "curves": [curve_ids.to_pylist()],
            "days": [days.tobytes()],
            "scores": [scores.tobytes()],
        }
    )


def _find_top_matches_in_tile(tile: pa.Table, top_k: int, min_dates: int) -> pa.Table:
    """Find each curve's top matches in the tile's other block, or its own if there is only one."""
    days = [np.frombuffer(block.as_buffer(), np.int32) for block in tile["days"]]
    common_days = np.intersect1d(days[0], days[-1])
    blocks = []
    for curve_ids, block_days, scores in zip(tile["curves"], days, tile["scores"]):
        matrix = np.frombuffer(scores.as_buffer()).reshape(
            len(curve_ids), len(block_days)
        )
        blocks.append((curve_ids.values, matrix[:, np.isin(block_days, common_days)]))
    matches = (
        _find_top_matches(*left, *right, top_k, min_dates)
        for left, right in zip(blocks, blocks[::-1])
    )
    return pa.concat_tables(table for tables in matches for table in tables)


def _find_top_matches(
    curve_ids: pa.Array,
    scores: np.ndarray,
    other_curve_ids: pa.Array,
    other_scores: np.ndarray,
    top_k: int,
    min_dates: int,
) -> Iterator[pa.Table]:
    chunk_size = max(MAX_CHUNK_CELLS // len(other_curve_ids), 1)
    for start in range(0, len(curve_ids), chunk_size):
        overlap, correlations = compute_pairwise_correlations(
            scores[start : start + chunk_size], other_scores
        )
        correlations[overlap < min_dates] = np.nan
        if curve_ids is other_curve_ids:
            np.fill_diagonal(correlations[:, start:], np.nan)
        top_idx = np.argsort(-correlations, axis=1, kind="stable")[:, :top_k]
        rows, ranks = np.nonzero(
            np.isfinite(np.take_along_axis(correlations, top_idx, axis=1))
        )
        match_idx = top_idx[rows, ranks]
        columns = {
            "curve_id": curve_ids.take(start + rows),
            "other_curve_id": other_curve_ids.take(match_idx),
            "common_dates": overlap[rows, match_idx].astype(np.int64),
            "correlation": correlations[rows, match_idx].clip(-1, 1),
        }
        yield pa.table(columns)


def _build_score_blocks(
    scores: DataFrame, min_dates: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Pack level scores of curves with at least ``min_dates`` dates into blocks, by first date."""
    level_scores = scores.where("pc = 1").selectExpr(
        "curve_id", "unix_date(obs_date) AS day", "score"
    )
    eligible_curves, metrics = checkpoint_measured(
        level_scores.groupBy("curve_id")
        .agg(F.min("day").alias("first_day"), count("*").alias("dates"))
        .where(col("dates") >= min_dates),
        curves=count("*"),
    )
    date_count = level_scores.select("day").distinct().count()
    curves_per_block = max(block_bytes // (8 * max(date_count, 1)), 1)
    block_assignments = with_row_number(
        eligible_curves, [], ["first_day", "curve_id"], "place"
    ).selectExpr("curve_id", f"(place - 1) div {curves_per_block} AS block")
    points = Lookup(block_assignments, CURVE_KEY).join_to(level_scores, spread_by=None)
    blocks = checkpoint(
        points.groupBy("block").applyInArrow(_pack_block, _BLOCK_SCHEMA)
    )
    return blocks, -(-metrics["curves"] // curves_per_block)


def find_most_correlated_curves(
    scores: DataFrame,
    top_k: int = 5,
    min_dates: int = 60,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each curve's ``top_k`` matches by correlation of level scores on their common dates.

    An exact result requires comparing all pairs of curves, but pairs are never materialized as
    rows. Curves are packed once into blocks sized to fit a task. Each pair of blocks (a tile) is
    correlated by matrix multiplication and emits only the ``top_k`` matches per curve. Block pairs
    with too little date overlap are pruned.
    """
    blocks, block_count = _build_score_blocks(scores, min_dates, block_bytes)
    other_blocks = blocks.select("block", "first_day", "last_day").toDF(
        "other", "begins", "ends"
    )
    tile_assignments = (
        blocks.selectExpr(
            "block", "last_day", f"explode(sequence(block, {block_count - 1})) AS other"
        )
        .join(other_blocks, "other")
        .where(least("last_day", "ends") - col("begins") + 1 >= min_dates)
        .withColumn("tile", col("block") * block_count + col("other"))
        .selectExpr("tile", "explode(array_distinct(array(block, other))) AS block")
    )
    rank_window = Window.partitionBy("curve_id").orderBy(
        desc("correlation"), "other_curve_id"
    )
    return (
        Lookup(tile_assignments, ["block"])
        .join_to(blocks, spread_by=None)
        .repartition(max(block_count * (block_count + 1) // 2, 1), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _find_top_matches_in_tile(tile, top_k, min_dates),
            _CORRELATION_SCHEMA,
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
        .select("curve_id", "place", "other_curve_id", "common_dates", "correlation")
    )


def _build_dense_series(changes: DataFrame, grid: TenorGrid) -> tuple[DataFrame, int]:
    """Build a dense ``series`` of ``z`` per curve and tenor, filling missing dates with 0."""
    calendar = with_row_number(
        changes.select("obs_date").distinct(), [], ["obs_date"], "place"
    )
    date_lookup = Lookup(calendar, ["obs_date"], count=count("*"))
    histories = (
        date_lookup.join_to(changes, spread_by=None)
        .groupBy("curve_id")
        .agg(expr("sort_array(collect_list(struct(int(place) AS place, z))) AS days"))
    )
    padding_sql = (
        "array_repeat(0D, day.place - coalesce(get(days, n - 1).place, 0) - 1)"
    )
    series_sql = f"""concat(flatten(transform(days, (day, n) -> array_append({padding_sql}, day.z[_slot]))),
                        array_repeat(0D, {date_lookup.metrics["count"]} - element_at(days, -1).place))"""
    series_by_tenor = grid.unpack(
        histories, "curve_id", "tenor", f"{series_sql} AS series"
    )
    return series_by_tenor, date_lookup.metrics["count"]


def fit_market_factors(
    standardized: DataFrame, grid: TenorGrid, factor_count: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Fit principal components to ``z`` across all curves jointly, treating missing values as 0.

    Each curve and tenor is one row of a distributed matrix with a column per date, which Spark's
    truncated SVD reduces to ``factor_count`` singular vectors.

    Returns:
        The scores per ``obs_date`` and ``factor_no``, and the loadings per curve, tenor and factor.
    """
    changes, metrics = checkpoint_measured(
        standardized.select("curve_id", "obs_date", "z"),
        squares=F.sum(grid.total("z[{i}] * z[{i}]")),
    )
    series, date_count = _build_dense_series(changes, grid)
    series = checkpoint(series)

    weights, variance_ratios = np.empty((0, factor_count)), [0.0] * factor_count
    if date_count:
        rows = series.select(array_to_vector("series").alias("z"))
        svd = RowMatrix(
            checkpoint(MLUtils.convertVectorColumnsFromML(rows))
        ).computeSVD(factor_count)
        singular_values = svd.s.toArray()
        vectors = svd.V.toArray()
        signs = np.sign(
            vectors[np.abs(vectors).argmax(axis=0), np.arange(len(singular_values))]
        )
        weights, variance_ratios = (
            vectors * signs / singular_values,
            (singular_values**2 / metrics["squares"]).tolist(),
        )

    @arrow_udf("array<double>")
    def project(series: pa.Array) -> pa.Array:
        return matrix_to_list_array(list_array_to_matrix(series, date_count) @ weights)

    loadings = checkpoint(
        series.select("curve_id", "tenor", posexplode(project("series"))).selectExpr(
            "curve_id", "tenor", "pos + 1 AS factor_no", "col AS loading"
        )
    )
    loadings_by_curve = loadings.groupBy("curve_id", "factor_no").agg(
        grid.pack("loading").alias("loadings")
    )
    scores = (
        Lookup(loadings_by_curve, CURVE_KEY)
        .join_to(changes, spread_by=None)
        .groupBy("obs_date", "factor_no")
        .agg(F.sum(grid.total("loadings[{i}] * z[{i}]")).alias("score"))
        .withColumn(
            "variance_ratio", element_at(lit(variance_ratios), col("factor_no"))
        )
    )
    return scores, loadings
