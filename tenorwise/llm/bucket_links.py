"""Verification of MinHash buckets of any size, without losing connectivity or enumerating pairs.

Each bucket is partitioned into blocks, and its most representative text, the hub, is replicated to
every block. Verifying the blocks connects a group of near-duplicates in linear time, regardless of
its size. The only edges that may still be missing are those between the components found so far,
across different blocks of the same bucket.

A component that fills more than one block of a bucket is a large cluster (the ``crowd`` column).
Every other text in the bucket is first compared with the union of the cluster's shingles, which
gives an upper bound on its similarity to all members. Only texts that pass this filter are compared
with the members, and texts outside all large clusters are compared with each other. Comparisons run
in tiles, each pairing one block of build-side texts with one group of probe-side texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tenorwise.functions.arrow import to_vectors
from tenorwise.llm.batches import Batches
from tenorwise.llm.components import connected_components
from tenorwise.llm.frames import materialize
from tenorwise.llm.weighted_minhash import ShingleVector, find_spanning_edges
from tenorwise.plans.joins import Lookup
from tenorwise.plans.sizing import spread

BLOCK_TEXTS = 256
SHINGLES_PER_BLOCK = 500_000

_EDGES_PER_BATCH = 10_000
# Safe as a sentinel: a cluster is identified by one of its text ids, which are never negative.
_NO_CLUSTER = -1
_BUCKET_CLUSTER_KEY = ["bucket", "crowd"]


def find_similar_components(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the ``component`` of each ``text_id`` that is similar to another text in a shared bucket.

    Args:
        vectors: materialized output of ``build_shingle_vectors``, with each vector's ``buckets``.
    """
    bucket_members = _build_bucket_members(vectors)
    block_ids = when(
        col("text_id") == col("hub"), _partition_indices("blocks")
    ).otherwise(_own("blocks"))
    singletons = bucket_members.withColumns(
        {"node": col("text_id"), "crowd": lit(_NO_CLUSTER)}
    )
    edges = _verified(
        _assign_tiles(singletons, block_ids, array(lit(0))), vectors, threshold
    )
    components = connected_components(edges).toDF("text_id", "component")

    large_buckets = bucket_members.where(col("blocks") > 1).select(
        "bucket", "text_id", "hub", "size"
    )
    if large_buckets.isEmpty():
        return components
    labeled = large_buckets.join(components.hint("merge"), "text_id", "left")
    members = materialize(labeled.withColumn("node", coalesce("component", "text_id")))
    cross_edges = _verified(
        _build_cross_component_tiles(members, vectors, threshold), vectors, threshold
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(cross_edges.union(components)).toDF(*components.columns)


def _build_bucket_members(vectors: DataFrame) -> DataFrame:
    """Return each bucket's members with its ``hub`` and ``blocks``, deduplicating identical buckets."""
    members = vectors.select(
        "text_id",
        array_size("shingles").alias("size"),
        (col("private") / col("shared")).alias("oddity"),
        explode("buckets").alias("bucket"),
    )
    hub = min_by("text_id", "oddity").alias("hub")
    members_hash = bit_xor(xxhash64("text_id")).alias("roster")
    buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("texts"), _parts().alias("blocks"), hub, members_hash)
        .where(col("texts") > 1)
        .dropDuplicates(["roster", "texts"])
        .select("bucket", "blocks", "hub")
    )
    return materialize(
        Lookup(buckets, ["bucket"]).join_to(members, spread_by="text_id")
    )


def _build_cross_component_tiles(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Build tiles covering every pair of a bucket's ``members`` that could connect two components."""
    clusters = Lookup(
        members.groupBy("bucket", "node")
        .agg(_parts().alias("blocks"))
        .where(col("blocks") > 1)
        .select("bucket", "node", col("node").alias("crowd")),
        ["bucket", "node"],
    )
    build_side = materialize(
        clusters.join_to(members, "text_id", "left").fillna({"crowd": _NO_CLUSTER})
    )
    candidates = materialize(
        Lookup(clusters.rows.select(*_BUCKET_CLUSTER_KEY), ["bucket"])
        .join_to(
            build_side.withColumnRenamed("crowd", "own_crowd"), spread_by="text_id"
        )
        .where(col("own_crowd") < col("crowd"))
        .drop("own_crowd")
    )
    probe_side = build_side.where(col("crowd") == _NO_CLUSTER)
    if not candidates.isEmpty():
        probe_side = probe_side.unionByName(
            _prune_candidates(candidates, build_side, vectors, threshold)
        )

    block_counts = build_side.groupBy(*_BUCKET_CLUSTER_KEY).agg(
        _parts().alias("blocks")
    )
    group_counts = probe_side.groupBy(*_BUCKET_CLUSTER_KEY).agg(
        _parts().alias("groups")
    )
    tile_grid = Lookup(
        block_counts.join(group_counts.hint("merge"), _BUCKET_CLUSTER_KEY),
        _BUCKET_CLUSTER_KEY,
    )
    probe_tiles = _assign_tiles(
        tile_grid.join_to(probe_side, "text_id"),
        _partition_indices("blocks"),
        _own("groups"),
    )
    build_tiles = _assign_tiles(
        tile_grid.join_to(build_side, "text_id"),
        _own("blocks"),
        _partition_indices("groups"),
    )
    return probe_tiles.union(build_tiles).distinct()


def _prune_candidates(
    candidates: DataFrame, build_side: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Keep the (text, cluster) ``candidates`` where some cluster member may be similar to the text.

    Two texts are similar if their overlap is at least ``threshold / (1 + threshold)`` of their
    combined weight. No member overlaps more than the union of the cluster's shingles does, and none
    weighs less than the cluster's minimum total weight, which gives an upper bound.
    """
    candidate_key = ["text_id", "crowd"]
    total_weight = col("shared") + col("private")
    cluster_members = Lookup(
        candidates.select(*_BUCKET_CLUSTER_KEY).distinct(), _BUCKET_CLUSTER_KEY
    ).matching(build_side, "text_id")
    probe_vectors, member_vectors = (
        df.select(*candidate_key).distinct().join(vectors.hint("merge"), "text_id")
        for df in (candidates, cluster_members)
    )
    cluster_shingles = Lookup(
        member_vectors.select(
            "crowd", total_weight.alias("total"), explode("shingles").alias("shingle")
        )
        .groupBy("crowd", "shingle")
        .agg(F.min("total").alias("least")),
        ["crowd", "shingle"],
    )
    shingle_weights = inline(arrays_zip("shingles", "weights")).alias(
        "shingle", "weight"
    )
    viable_pairs = (
        cluster_shingles.join_to(
            probe_vectors.select(
                *candidate_key, total_weight.alias("total"), shingle_weights
            ),
            spread_by="text_id",
        )
        .groupBy(*candidate_key)
        .agg((F.sum("weight") / (F.min("total") + F.min("least"))).alias("overlap"))
        .where(col("overlap") >= threshold / (1 + threshold))
    )
    return materialize(
        candidates.join(viable_pairs.hint("merge"), candidate_key, "left_semi")
    )


def _parts() -> Column:
    """Return the number of partitions a group of vectors needs for each to fit in a tile."""
    return ceil(greatest(count("*") / BLOCK_TEXTS, F.sum("size") / SHINGLES_PER_BLOCK))


def _own(count_col: str) -> Column:
    return array(pmod(xxhash64("text_id", "bucket"), col(count_col)))


def _partition_indices(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _assign_tiles(
    members: DataFrame, block_ids: Column, group_ids: Column
) -> DataFrame:
    """Assign each text to one ``tile`` per combination of its ``block_ids`` and ``group_ids``."""
    return (
        members.withColumn("block", explode(block_ids))
        .withColumn("group", explode(group_ids))
        .select(
            "text_id",
            "node",
            "hub",
            xxhash64(*_BUCKET_CLUSTER_KEY, "block", "group").alias("tile"),
        )
    )


def _verified(tiles: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the spanning edges between each tile's nodes. A hub's edges start at the hub."""
    weighted_vectors = vectors.select("text_id", "shingles", "weights", "private")
    tile_vectors = tiles.join(weighted_vectors.hint("merge"), "text_id")
    hub_first = spread(tile_vectors, "tile").sortWithinPartitions(
        "tile", expr("text_id <> hub")
    )
    edges = hub_first.mapInArrow(
        partial(_verify_candidates, threshold=threshold), "a long, b long"
    )
    return materialize(edges.distinct())


def _verify_candidates(batches: Batches, threshold: float) -> Iterator[pa.RecordBatch]:
    def iter_tile_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, ShingleVector]]:
        nodes = batch["node"].to_pylist()
        private_weights = batch["private"].to_pylist()
        shingles = to_vectors(batch["shingles"])
        weights = to_vectors(batch["weights"])
        return zip(
            batch["tile"].to_pylist(),
            map(ShingleVector, nodes, shingles, weights, private_weights),
        )

    tiles = groupby(
        chain.from_iterable(map(iter_tile_vectors, batches)), key=itemgetter(0)
    )
    edges_by_tile = (
        find_spanning_edges([vector for _, vector in tile], threshold)
        for _, tile in tiles
    )
    for edge_batch in batched(chain.from_iterable(edges_by_tile), _EDGES_PER_BATCH):
        yield pa.record_batch(list(np.array(edge_batch).T), names=["a", "b"])
