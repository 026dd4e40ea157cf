"""Exact top-k inner product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks. Each task processes one tile,
a (shard, block) pair: it builds one sorted list per dimension and scans the lists in order, keeping
lower and upper bounds on every score. A query stops once no other candidate can reach its k best
lower bounds, and only those k scores are computed in full. Spark merges the per-shard results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tenorwise.plans.sizing import spread

QUERY_BATCH_SIZE = 64

_TOP_K_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "query_hash", "vec_id", "score"], pa.int64())
)
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 64) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own ``vec_id`` and returns fewer rows if there are too few candidates. Ties
    go to the smaller ``vec_id``. Rows with a null id, vector or component are dropped. Shorter
    vectors are zero-padded. Queries are deduplicated, but duplicate candidates are kept. Scores
    are clamped to the int64 range. Either input may be empty. A tile's matrices are padded to its
    longest vector, so reduce ``shard_rows`` and ``block_rows`` if any vectors are very long.

    Args:
        shard_rows, block_rows: approximate number of candidates and queries a task holds at once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    num_shards = candidates.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1

    # Salt with the input partition id, which separates exact duplicates and is stable on retries.
    shard_id = pmod(xxhash64("vec_id", "vector", spark_partition_id()), lit(num_shards))
    block_id = pmod(xxhash64("vec_id", "vector"), lit(num_blocks))
    tile_results = (
        _group_by_tile(
            queries.withColumn("query_hash", xxhash64("vector")),
            _explode_range(num_shards),
            block_id,
        )
        .cogroup(_group_by_tile(candidates, shard_id, _explode_range(num_blocks)))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            "query_id long, query_hash long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = tile_results.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return vectors.where(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
    tiled = df.select("*", shard.alias("shard")).select("*", block.alias("block"))
    return spread(tiled, "shard", "block").groupBy("shard", "block")


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _TOP_K_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, vectors = _to_exact_matrices(block["vector"], shard["vector"])
    results = []
    for query_idx, match_idx, _ in find_top_k_indices(
        queries, query_ids, vectors, vec_ids, k
    ):
        scores = (
            (queries[query_idx] * vectors[match_idx])
            .sum(axis=1)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
        )
        columns = (
            query_ids[query_idx],
            block["query_hash"].take(query_idx),
            vec_ids[match_idx],
        )
        results.append(
            pa.table([*columns, scores.astype(np.int64)], schema=_TOP_K_SCHEMA)
        )
    return pa.concat_tables(results).combine_chunks()


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices in the fastest dtype that represents all score bounds exactly."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = int(max(1, *(sizes.max() for sizes in lengths)))
    matrices, max_magnitude = [], 4 * width
    for vectors, sizes in zip(list_arrays, lengths):
        matrix = np.zeros((len(sizes), width), np.int64)
        matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        max_magnitude *= max(1, int(matrix.max()), -int(matrix.min()))
        matrices.append(matrix)
    dtype = (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def read_sorted_lists(
    vectors: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan each dimension's sorted list from both ends, reading half the unread entries per step.

    Positive query weights need the largest values first and negative weights the smallest. Unread
    components are bounded by the values at the two cursors. Each step yields the number of entries
    read per list, and the sum and difference of every component's upper and lower bounds.
    """
    sort_order = np.argsort(vectors, axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, sort_order, axis=0)
    dimensions = np.arange(vectors.shape[1])
    read_values = np.zeros_like(vectors)
    unread_mask = np.ones_like(vectors)
    low, high = 0, len(vectors)
    while low < high:
        step = math.ceil((high - low) / 4)
        for entries in (slice(low, low + step), slice(high - step, high)):
            read_values[sort_order[entries], dimensions] = sorted_values[entries]
            unread_mask[sort_order[entries], dimensions] = 0
        low, high = low + step, high - step
        lower = sorted_values[low - 1]
        upper = sorted_values[high]
        yield min(2 * low, len(read_values)), 2 * read_values + unread_mask * (
            upper + lower
        ), unread_mask * (upper - lower)


def find_top_k_indices(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield paired indices of queries and their top ``k`` vectors, with the final scan depth.

    ``vectors`` must be sorted in tie-breaking order.
    """
    batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / QUERY_BATCH_SIZE)
    )
    active_batches = [(query_idx, np.arange(len(vectors))) for query_idx in batches]
    for depth, bound_sums, bound_widths in read_sorted_lists(vectors):
        remaining_batches = []
        for query_idx, candidate_idx in active_batches:
            midpoint = queries[query_idx] @ bound_sums[candidate_idx].T
            margin = np.abs(queries[query_idx]) @ bound_widths[candidate_idx].T
            is_self_match = query_ids[query_idx, None] == vec_ids[candidate_idx]
            lower = midpoint - margin
            lower[is_self_match] = -np.inf
            kth = max(len(candidate_idx) - k, 0)
            is_viable = (
                midpoint + margin >= np.partition(lower, kth, axis=1)[:, [kth]]
            ) & ~is_self_match
            only_ties_left = ~(is_viable & (margin > 0)).any(axis=1)
            done = (np.count_nonzero(is_viable, axis=1) <= k) | only_ties_left
            if done.any():
                rows, columns = _select_top_scores(lower[done], is_viable[done], k)
                yield query_idx[done][rows], candidate_idx[columns], depth
            if not done.all():
                remaining_batches.append(
                    (query_idx[~done], candidate_idx[is_viable[~done].any(axis=0)])
                )
        active_batches = remaining_batches
        if not active_batches:
            return


def _select_top_scores(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores in ``mask``; the leftmost wins ties."""
    rows, columns = np.nonzero(mask)
    columns = columns[np.lexsort((-scores[mask], rows))]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[in_top_k], columns[in_top_k]
