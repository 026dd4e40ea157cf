"""Group near-duplicate documents into classes using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. Texts whose signatures match on a full band share an LSH
bucket, and two texts in a bucket are linked if their exact weighted Jaccard similarity meets the
threshold. Each class is a connected component of the resulting graph.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tenorwise.functions.arrow import matrix_to_list_array, to_vectors
from tenorwise.llm.batches import hash_word_sequences
from tenorwise.llm.bucket_links import find_similar_components
from tenorwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    document_key,
    unpack_row,
    materialize,
    materialize_with_cleanup,
)
from tenorwise.llm.shingle_weights import build_shingle_vectors
from tenorwise.llm.weighted_minhash import compute_weighted_minhash
from tenorwise.plans.joins import Lookup

# Weight sums have floating-point error, and a pair exactly at the threshold must still match.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s**band_samples) ** bands``. With the defaults, that false negative rate is 1 in 2,800
    at 0.8, and 1 in 57 million at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5

    def __post_init__(self):
        counts = self.shingle_words, self.bands, self.band_samples
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and all counts must be positive"
            )


def assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``is_duplicate`` to every row of ``docs``.

    ``class_id`` is the minimum ``doc_id`` in the class, and ``class_size`` is its row count. Rows
    with that ``doc_id`` and its text are canonical, and all others are duplicates. Null ids sort
    last, and ties are broken by a digest of the text. A text without words, such as an empty one,
    matches only its exact duplicates. A null text matches nothing and forms a singleton class. A
    very long text is shingled in a single task, which needs about 20 times its size in memory.
    """
    classes_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_classes(docs, config)
    )
    joined_df = Lookup(classes_df, ["digest"]).join_to(
        pack_row(docs, _text_digest(), "doc_id"), "doc_id", "left"
    )
    is_canonical = col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    return unpack_row(
        joined_df,
        class_id=coalesce("class_id", "doc_id"),
        class_size=coalesce("class_size", lit(1)),
        is_duplicate=col("class_size").isNotNull() & ~is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates from ``docs``, keeping only one row per ``doc_id`` and text."""
    packed_df = docs.select(struct("*").alias("original"), "doc_id", "text")
    canonical_df = assign_duplicate_classes(packed_df, config).where(
        ~col("is_duplicate")
    )
    keyed_df = canonical_df.select(col("original").alias("row"), *document_key())
    duplicate_keys = Lookup(
        docs.groupBy(*document_key()).count().where(col("count") > 1),
        DOCUMENT_KEY_COLUMNS,
    )
    if duplicate_keys.is_empty:
        return unpack_row(keyed_df)
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduplicated_df = (
        duplicate_keys.matching(keyed_df, spread_by="key_id")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(min_hash_row)
    )
    return unpack_row(
        duplicate_keys.join_to(keyed_df, "key_id", "left_anti").unionByName(
            deduplicated_df
        )
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _find_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the class of each ``digest`` that has duplicates. ``leads`` marks canonical texts."""
    threshold = config.threshold - _ROUNDING_TOLERANCE
    shingle_size = config.shingle_words
    distinct_df = (
        docs.where(col("text").isNotNull())
        .groupBy(_text_digest())
        .agg(
            first("text").alias("text"),
            F.min("doc_id").alias("id"),
            count("*").alias("rows"),
        )
    )
    text_id = monotonically_increasing_id()
    texts_df = materialize(
        distinct_df.withColumns({"text_id": text_id, "bytes": octet_length("text")})
    )
    vectors_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: build_shingle_vectors(texts_df, shingle_size, threshold),
    )
    components_df = find_similar_components(
        materialize(_with_lsh_buckets(vectors_df, config)), threshold
    )

    members_df = materialize(
        texts_df.join(components_df.hint("merge"), "text_id", "left")
        .where(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "text_id",
            "digest",
            "id",
            "rows",
            coalesce("component", "text_id").alias("root"),
        )
    )
    summary_df = members_df.groupBy("root").agg(
        F.min("id").alias("class_id"),
        F.sum("rows").alias("class_size"),
        min_by("text_id", struct(isnull("id"), "id", "digest")).alias("leader"),
    )
    is_canonical_text = (col("text_id") == col("leader")).alias("leads")
    classified_df = Lookup(summary_df, ["root"]).join_to(
        members_df, spread_by="text_id"
    )
    return classified_df.select("digest", "class_id", "class_size", is_canonical_text)


def _with_lsh_buckets(vectors_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add the LSH ``buckets`` of each vector, one per band."""
    shape = config.band_samples, config.bands

    @arrow_udf("array<long>")
    def hash_bands(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        signatures = [
            compute_weighted_minhash(*vector, count=shape[0] * shape[1]).reshape(shape)
            for vector in zip(to_vectors(shingles), to_vectors(weights))
        ]
        return matrix_to_list_array(hash_word_sequences(np.stack(signatures, axis=1)))

    # Private shingles cannot be sampled by any other text, so they are collapsed into a single
    # feature with their total weight.
    shingles = array_append("shingles", xxhash64("digest"))
    weights = array_append("weights", greatest("private", lit(_ROUNDING_TOLERANCE)))
    return vectors_df.withColumn("buckets", hash_bands(shingles, weights))
