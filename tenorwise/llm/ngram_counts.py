"""Exact counts of frequent phrases in a corpus, computed from persisted per-shard FM-indexes.

Each task splits its texts into shards of a few megabytes per language and indexes them locally, so
text is never shuffled. Phrases are then counted one length at a time: every shard emits partial
counts, which are summed. A phrase can only be frequent if both subphrases that are one word shorter
are frequent (Apriori pruning), so each pass tells the shards which intervals are worth extending.

A shard has about as many distinct phrases as words. They are shuffled as compressed blocks, one per
hash bucket, which takes a third of the disk space of individual rows. The number of buckets scales
with the corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit

from tenorwise.functions.arrow import split_to_list_array
from tenorwise.llm.batches import (
    Batches,
    pieces,
    find_run_starts,
    hash_word_sequences,
    iter_text_bytes,
    hash_words,
)
from tenorwise.llm.fm_index import SEPARATOR_ID, FmIndex, PhraseIntervals
from tenorwise.llm.frames import materialize
from tenorwise.llm.shipping import broadcast_with_code
from tenorwise.plans.sizing import spread

UNDETERMINED_LANG = "und"

# Characters that mark a phrase boundary. No phrase spans one.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Bloom filter sizing: bits per frequent phrase, and a cap on the total size.
FILTER_BITS_PER_PHRASE = 32
MAX_FILTER_BYTES = 16 << 20

# Corpus words per hash bucket, which roughly bounds the number of distinct phrases in a bucket.
BUCKET_WORDS = 1_000_000

_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"." * len(PHRASE_DELIMITERS) + b" "
).lower()
_SHARDS_SCHEMA = "lang string, depth int, n_words long, vocabulary binary, before binary, after binary"
_PARTIAL_COUNTS_SCHEMA = "bucket long, lang string, phrases binary, counts array<int>"
_COUNTS_SCHEMA = "lang string, phrase binary, count long"

# Each row is an entire shard, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class NgramIndex:
    """The persisted index ``shards`` of a corpus, reusable across phrase-count queries."""

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, depth: int = 4, folder: str | None = None) -> Self:
        """Index the full ``text`` of each row by ``lang``, for phrases of up to ``depth`` words.

        Text is split on spaces, tabs and ``PHRASE_DELIMITERS``, and ASCII letters are lowercased.
        A null text has no words, and a null ``lang`` becomes ``und``. Duplicate rows are each
        counted. A very long text produces a larger shard, which needs about 20 times its size in
        memory.
        """
        texts = docs.select(
            coalesce("lang", lit(UNDETERMINED_LANG)).alias("lang"), "text"
        )
        shards = texts.mapInArrow(partial(_index_shards, depth=depth), _SHARDS_SCHEMA)
        return cls(materialize(shards, folder, _LARGE_ROW_WRITE_OPTIONS))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an existing index from ``folder``."""
        return cls(spark.read.schema(_SHARDS_SCHEMA).parquet(folder))

    def word_totals(self) -> DataFrame:
        """Return the word count ``n`` for each ``lang`` with at least one word."""
        return self.shards.groupBy("lang").agg(F.sum("n_words").alias("n"))

    def frequent_phrases(self, min_count: int, longest: int) -> DataFrame:
        """Return each ``lang`` and ``phrase`` with a ``count`` of at least ``min_count``.

        Phrases have 1 to ``longest`` words, joined by single spaces. Overlapping occurrences are
        all counted.
        """
        total_words, depth = self.shards.agg(F.sum("n_words"), F.min("depth")).first()
        if not 1 <= longest <= (depth or longest):
            raise ValueError(f"the index does not hold phrases of {longest} words")
        buckets = (total_words or 0) // BUCKET_WORDS + 1

        def aggregate_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _sum_partial_counts(batches).filter(
                pc.field("count") >= min_count
            ).to_batches()

        levels, filters = [], []
        while len(levels) < longest:
            filters += [_build_bloom_filter(level) for level in levels[-1:]]
            count_fn = partial(_count_phrases, tuple(filters), buckets)
            partial_counts = self.shards.mapInArrow(count_fn, _PARTIAL_COUNTS_SCHEMA)
            totals = (
                spread(partial_counts, "bucket")
                .groupBy("bucket")
                .applyInArrow(aggregate_bucket, _COUNTS_SCHEMA)
            )
            levels.append(
                materialize(totals.withColumn("phrase", col("phrase").cast("string")))
            )
        for broadcast in filters:
            broadcast.unpersist()
        return reduce(DataFrame.union, levels)


def _index_shards(batches: Batches, depth: int) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        by_language = pa.table(chunk).group_by("lang", use_threads=False)
        for lang, texts in zip(*by_language.aggregate([("text", "list")]).columns):
            vocabulary, ids = _encode_words(texts.values)
            if n_words := np.count_nonzero(ids):
                index = FmIndex.of(ids, depth)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, 1),
                        "depth": pa.array([depth], pa.int32()),
                        "n_words": [n_words],
                        "vocabulary": [b" ".join(vocabulary)],
                        "before": [_to_byte_planes(index.before)],
                        "after": [_to_byte_planes(index.after)],
                    }
                )


def _to_byte_planes(ids: np.ndarray) -> bytes:
    """Byte-shuffle ``ids`` for better compression: all first bytes, then all second bytes, etc."""
    return ids.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: pa.Scalar) -> np.ndarray:
    byte_matrix = np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(np.column_stack(list(byte_matrix))).view("<i4").ravel()


def _encode_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode ``texts`` into a vocabulary and word ids. Entry 0 is the separator."""
    normalized = (
        b".".join(iter_text_bytes(texts))
        .translate(_NORMALIZATION_TABLE)
        .replace(b".", b" . ")
    )
    words = pc.split_pattern(
        pa.array([b". " + normalized + b" ."], pa.large_binary()), " "
    ).flatten()
    encoded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    ids = encoded.indices.to_numpy()
    return (
        encoded.dictionary.to_pylist(),
        ids[1:][(ids[1:] != SEPARATOR_ID) | (ids[:-1] != SEPARATOR_ID)],
    )


class _BloomFilter(NamedTuple):
    """A blocked Bloom filter that sets two bits in one 64-bit cell per phrase.

    It has no false negatives. Saturation only causes extra phrases to be counted, which does not
    affect the result.
    """

    cells: np.ndarray

    @staticmethod
    def locate(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> 12 & size - 1, 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cell, bits = self.locate(hashes, len(self.cells))
        return self.cells[cell] & bits == bits


def _build_bloom_filter(phrases: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of ``phrases``, capped at ``MAX_FILTER_BYTES``.

    All phrases must have the same number of words.
    """
    target_size = 1 << (phrases.count() * FILTER_BITS_PER_PHRASE // 64).bit_length()
    size = min(target_size, MAX_FILTER_BYTES // 8)

    def compute_bitmasks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            word_hashes = hash_words(
                b" ".join(iter_text_bytes(batch["phrase"])).split(b" ")
            )
            lang_hashes = hash_words(list(iter_text_bytes(batch["lang"])))
            hashes = hash_word_sequences(
                word_hashes.reshape(len(batch), -1).T ^ lang_hashes
            )
            yield pa.record_batch(
                list(_BloomFilter.locate(hashes, size)), ["cell", "bits"]
            )

    masks_by_cell = phrases.mapInArrow(
        compute_bitmasks, "cell long, bits long"
    ).groupBy("cell")
    merged_masks = masks_by_cell.agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(size, np.int64)
    cells[merged_masks["cell"].to_numpy()] = merged_masks["bits"].to_numpy()
    return broadcast_with_code(phrases.sparkSession, _BloomFilter(cells))


def _count_phrases(
    filters: Sequence[Broadcast], buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial counts of candidate phrases with ``len(filters) + 1`` words."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for lang, vocabulary, *transforms in zip(
            *batch.drop_columns(["depth", "n_words"]).columns
        ):
            words = vocabulary.as_py().split(b" ")
            hashes = hash_words(words) ^ hash_words([lang.as_buffer()])
            index = FmIndex(*map(_from_byte_planes, transforms))
            candidates = _expand_phrases(
                index, hashes, [broadcast.value for broadcast in filters]
            )

            bucket = hash_word_sequences(hashes[candidates.words.T]) % buckets
            order = np.argsort(
                bucket.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            candidates = candidates.where(order)
            bucket_starts = find_run_starts(bucket[order])
            sizes = np.diff(bucket_starts, append=len(order))
            word_columns = map(pa.array(words, pa.binary()).take, candidates.words.T)
            phrase_lists = split_to_list_array(
                pc.binary_join_element_wise(*word_columns, b" "), sizes
            )
            compressed = [
                compress(text)
                for text in pc.binary_join(phrase_lists, b".").to_pylist()
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket[order[bucket_starts]],
                    "lang": pa.repeat(lang, len(sizes)),
                    "phrases": pa.array(compressed, pa.binary()),
                    "counts": split_to_list_array(
                        pa.array(candidates.counts, pa.int32()), sizes
                    ),
                }
            )


def _sum_partial_counts(batches: Batches) -> pa.Table:
    """Sum one bucket's partial counts, merging incrementally to bound memory for any shard count."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(
            ["lang", "phrase"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    decompress, tables = zstandard.ZstdDecompressor().decompress, []
    for batch in batches:
        texts = pa.array(map(decompress, batch["phrases"].to_pylist()), pa.binary())
        counts = {
            "lang": batch["lang"].take(batch["counts"].value_parent_indices()),
            "phrase": pc.split_pattern(texts, ".").flatten(),
            "count": batch["counts"].flatten().cast(pa.int64()),
        }
        should_merge = sum(map(len, tables[1:])) > BUCKET_WORDS
        tables = [
            *([merge_counts(tables)] if should_merge else tables),
            pa.table(counts),
        ]
    return merge_counts(tables)


def _expand_phrases(
    index: FmIndex, hashes: np.ndarray, filters: Sequence[_BloomFilter]
) -> PhraseIntervals:
    """Extend phrases by one word per filter, alternating right and left and pruning at each step."""
    phrases = index.single_words()
    for length, bloom_filter in enumerate(filters, 1):
        seeds = phrases.where(
            bloom_filter.may_hold(hash_word_sequences(hashes[phrases.words.T]))
        )
        extended = index.extend_right(seeds) if length % 2 else index.extend_left(seeds)
        other_subphrase = (
            extended.words[:, 1:] if length % 2 else extended.words[:, :-1]
        )
        phrases = extended.where(
            bloom_filter.may_hold(hash_word_sequences(hashes[other_subphrase.T]))
        )
    return phrases
