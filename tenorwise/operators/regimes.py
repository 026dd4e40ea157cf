"""K-means clustering of curve shapes into regimes, over every clean date of every curve."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr, from_json, get, inline, lit, sqrt

from tenorwise.grid import TenorGrid
from tenorwise.plans.lineage import checkpoint_measured
from tenorwise.plans.ordering import with_row_number

# K-means has converged when at most this fraction of shapes would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005
# Shapes within this Euclidean distance of each other are treated as identical.
SHAPE_TOLERANCE = 1e-9


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the ``distance`` from ``shape`` to its nearest centroid, and its index ``group``."""

    def distance_sql(centroid: np.ndarray) -> str:
        diffs = (
            f"(shape[{index}] - ({value!r}D))"
            for index, value in enumerate(centroid.tolist())
        )
        return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"

    candidates = (
        f"struct({distance_sql(c)} AS distance, {n} AS `group`)"
        for n, c in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_centroids(
    shapes: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Replace missing or duplicate centroids with the farthest shapes, while distinct ones exist."""
    is_distinct = (
        np.linalg.norm(centroids[:, None] - centroids, axis=2) > SHAPE_TOLERANCE
    )
    centroids = centroids[
        [is_distinct[row, :row].all() for row in range(len(centroids))]
    ]
    while len(centroids) < num_clusters:
        distances = shapes.select(
            _nearest_centroid(centroids)["distance"].alias("distance"), "shape"
        )
        distance, shape = distances.orderBy(desc("distance"), "shape").first()
        if distance <= SHAPE_TOLERANCE:
            break
        centroids = np.vstack([centroids, shape])
    return centroids


def _update_centroids(
    shapes: DataFrame, assignment: Column, previous_assignment: Column, grid: TenorGrid
) -> tuple[np.ndarray, float]:
    """Return the centroid of each non-empty cluster and the fraction of shapes reassigned."""
    rows = sorted(
        shapes.withColumns({"group": assignment, "before": previous_assignment})
        .groupBy("group", expr("group <> before"))
        .agg(count("*").alias("size"), grid.array("sum(shape[{i}])").alias("total"))
        .collect()
    )
    cluster_ids, is_reassigned, counts, sums = (
        np.array(column) for column in zip(*rows)
    )
    membership = np.unique(cluster_ids)[:, None] == cluster_ids
    return (
        membership @ sums / (membership @ counts)[:, None],
        counts[is_reassigned].sum() / counts.sum(),
    )


def _run_kmeans(
    shapes: DataFrame, assignment: Column, num_clusters: int, grid: TenorGrid
) -> tuple[Column, np.ndarray]:
    """Refine ``assignment`` until convergence and return the 0-based cluster ids and centroids.

    Every iteration that reassigns a shape lowers the sum of squared distances, so the loop always
    terminates.
    """
    centroids, _ = _update_centroids(shapes, assignment, assignment, grid)
    num_labels = len(centroids)
    while True:
        seeds = _reseed_centroids(shapes, centroids, num_clusters)
        new_assignment = _nearest_centroid(seeds)["group"]
        new_centroids, reassigned_fraction = _update_centroids(
            shapes, new_assignment, assignment, grid
        )
        if (
            num_labels == len(centroids)
            and np.array_equal(seeds, centroids)
            and reassigned_fraction <= CONVERGENCE_THRESHOLD
        ):
            return assignment, centroids
        assignment = new_assignment
        centroids = new_centroids
        num_labels = len(seeds)


def cluster_shape_regimes(
    curves: DataFrame, grid: TenorGrid, num_regimes: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Cluster mean-centred curves into regimes, numbered by ascending slope.

    K-means is initialised from equal-sized slope buckets rather than random centroids, so the
    result is deterministic and never worse than that initial bucketing. Each iteration is one
    aggregation that returns a row per regime.

    Returns:
        Each curve and date with its ``regime`` and ``distance``, and the centroids by tenor.
    """
    centred = curves.withColumn("mean", grid.total("yields[{i}]") / len(grid)).select(
        "curve_id",
        "obs_date",
        expr(f"yields[{len(grid) - 1}] - yields[0] AS slope_pct"),
        grid.array("yields[{i}] - mean").alias("shape"),
    )
    centred, metrics = checkpoint_measured(centred, rows=count("*"))
    shapes = with_row_number(
        centred, [], ["slope_pct", "curve_id", "obs_date"], "place"
    )
    assignment, centroids = lit(0), np.empty((0, len(grid)))
    if row_count := metrics["rows"]:
        slope_bucket = expr(
            f"int((place - 1) * {min(num_regimes, row_count)} div {row_count})"
        )
        assignment, centroids = _run_kmeans(shapes, slope_bucket, num_regimes, grid)

    regime_ids = (
        np.argsort(np.argsort(centroids[:, -1] - centroids[:, 0])) + 1
    ).tolist()
    centroid_array = from_json(
        lit(
            json.dumps(
                [
                    {"regime": n, "centre": c}
                    for n, c in zip(regime_ids, centroids.tolist())
                ]
            )
        ),
        "array<struct<regime int, centre array<double>>>",
    )
    distance = sqrt(grid.total("pow(shape[{i}] - own.centre[{i}], 2)"))
    members = shapes.withColumn("own", get(centroid_array, assignment)).select(
        "curve_id", "obs_date", "slope_pct", "own.regime", distance.alias("distance")
    )
    centroid_rows = curves.sparkSession.range(1).select(inline(centroid_array))
    return members, grid.unpack(centroid_rows, "regime", "tenor", shape_pct="centre")
