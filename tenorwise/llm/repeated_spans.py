"""Deduplicate passages across documents using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences produce every residue.
For any two word positions, some offset smaller than the period moves both to a cover position.
Two equal windows therefore share an anchor: a shorter n-gram that starts at a cover position in
both, at the same offset in the window. Only anchors are hashed across the whole corpus. Repeated
anchors are expanded to their surrounding windows, which are grouped rather than compared pairwise.

Each task resolves duplicates within its own partition. Like a map-side combine, this sends only a
few rows per task to a passage's shuffle key, even if the passage appears in every document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    shiftright,
    struct,
)

from tenorwise.functions.arrow import split_to_list_array, to_struct_array
from tenorwise.llm.batches import (
    Batches,
    pieces,
    find_run_starts,
    mix64,
    hash_word_sequences,
    iter_text_bytes,
    hash_words,
)
from tenorwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    document_key,
    unpack_row,
    materialize,
    materialize_with_cleanup,
)
from tenorwise.llm.sent_digests import DigestCache

# `settled` is true if the task's own partition already shows that the occurrence is repeated.
_ANCHOR_SCHEMA = (
    "digest long, key_id long, key_hash long, position int, settled boolean"
)
_WINDOW_SCHEMA = f"{_ANCHOR_SCHEMA}, check int"
_REMOVAL_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start:long, end:long>>"


@dataclass(frozen=True)
class DifferenceCover:
    """The ``residues`` modulo ``period`` at which anchors start."""

    period: int = 7
    residues: tuple[int, ...] = (0, 1, 3)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period or not all(
            0 <= r < self.period for r in self.residues
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, using a 96-bit hash of
    each window. Windows are matched against the original input, not the deduplicated output.
    Repeats within one document, or between rows with the same ``doc_id``, are kept. Rows with a
    null ``doc_id`` are unchanged and do not affect other rows. A null text has no words and stays
    null. Each text is hashed in a single task, which needs about 20 times its size in memory.

    Args:
        cover: anchors have ``window - period + 1`` words. A longer window allows a longer period
            and fewer anchors, such as ``DifferenceCover(31, (0, 1, 3, 8, 12, 18))`` for 50 words.

    Returns:
        ``docs`` with the remaining ``text`` (whitespace preserved), the original ``n_words``,
        ``n_removed``, and ``removed_spans`` as word positions (0-based, ``end`` exclusive).
    """
    if window < cover.period:
        raise ValueError("a window must be at least one period long")
    texts = docs.where(col("doc_id").isNotNull()).select(*document_key(), "text")

    def find_repeated_windows() -> DataFrame:
        # Sort so a retried task produces the same chunks, since they determine the shuffle keys.
        sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
        anchors = sorted_texts.mapInArrow(
            partial(_emit_anchors, window=window, cover=cover), _ANCHOR_SCHEMA
        )
        is_repeated = count("*").over(Window.partitionBy("digest")) > 1
        anchor_bitmaps = materialize(
            _marks(anchors.withColumn("confirmed", is_repeated))
        )
        candidates = texts.join(anchor_bitmaps.hint("merge"), DOCUMENT_KEY_COLUMNS)
        windows = candidates.mapInArrow(
            partial(_emit_candidate_windows, window=window, cover=cover), _WINDOW_SCHEMA
        )
        is_duplicate = col("key_id") > F.min("key_id").over(
            Window.partitionBy("digest", "check")
        )
        return _marks(windows.withColumn("confirmed", is_duplicate))

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_windows_udf(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return _remove_windows(texts, bitmaps, window)

    window_bitmaps = materialize_with_cleanup(docs.sparkSession, find_repeated_windows)
    joined = pack_row(docs, *document_key()).join(
        window_bitmaps.hint("merge"), DOCUMENT_KEY_COLUMNS, "left"
    )
    return unpack_row(
        joined.select(
            "row",
            remove_windows_udf("row.text", coalesce("marks", array())).alias("cut"),
        ),
        text=coalesce(col("cut.text").cast("string"), "row.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
    )


def _marks(occurrences: DataFrame) -> DataFrame:
    """Collect each document's settled or confirmed positions into ``marks``, as 64-bit bitmaps."""
    return (
        occurrences.where("settled or confirmed")
        .groupBy(*DOCUMENT_KEY_COLUMNS, shiftright("position", 6).alias("block"))
        .agg(expr("bit_or(shiftleft(1L, position % 64))").alias("bits"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(struct("block", "bits")).alias("marks"))
    )


def _decode_bitmaps(bitmaps: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word position of every set bit in a ``marks`` column."""
    blocks, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    bitmap_idx, bit_offsets = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    rows = np.repeat(np.arange(len(bitmaps)), bitmaps.value_lengths().to_numpy())
    return rows[bitmap_idx], blocks[bitmap_idx] * 64 + bit_offsets


class _WordBatch:
    """The flattened word hashes of an input chunk, with each word's row index and position."""

    def __init__(self, chunk: pa.RecordBatch):
        hashes = [hash_words(text.split()) for text in iter_text_bytes(chunk["text"])]
        self.hashes = np.concatenate(hashes)
        self.lengths = np.array([len(words) for words in hashes])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.rows = np.repeat(np.arange(len(chunk)), self.lengths)
        self.positions = (np.arange(len(self.rows)) - self.firsts[self.rows]).astype(
            np.int32
        )
        self.ids, self.key_hashes = (
            chunk[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS
        )

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the words that start an n-gram of ``length`` words within their text."""
        return self.positions + length <= self.lengths[self.rows]

    def occurrences(
        self,
        starts: np.ndarray,
        digests: np.ndarray,
        settled: np.ndarray,
        key_by_digest: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Build the shuffle rows. To avoid skew, only ``key_by_digest`` rows keep their digest."""
        rows = self.rows[starts]
        return {
            "digest": np.where(key_by_digest, digests, self.key_hashes[rows] ^ rows),
            "key_id": self.ids[rows],
            "key_hash": self.key_hashes[rows],
            "position": self.positions[starts],
            "settled": settled,
        }


def _emit_anchors(
    batches: Batches, window: int, cover: DifferenceCover
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors of every text that is at least one window long.

    A digest is used as the shuffle key in the first two chunks that contain it, so that the second
    occurrence confirms the first as repeated.
    """
    anchor_length = window - cover.period + 1
    cache = DigestCache()
    for chunk in pieces(batches):
        words = _WordBatch(chunk)
        in_cover = np.isin(words.positions % cover.period, cover.residues)
        long_enough = words.lengths >= window
        starts = np.flatnonzero(
            in_cover & words.fits(anchor_length) & long_enough[words.rows]
        )
        digests = hash_word_sequences(
            words.hashes[starts + offset] for offset in range(anchor_length)
        )
        distinct, first_idx, inverse, counts = np.unique_all(digests)
        seen_counts, _ = cache.meet(
            distinct, distinct, words.ids[words.rows[starts[first_idx]]]
        )
        key_by_digest = np.zeros(len(starts), bool)
        key_by_digest[first_idx[seen_counts < 2]] = True
        yield pa.record_batch(
            words.occurrences(
                starts, digests, (counts + seen_counts > 1)[inverse], key_by_digest
            )
        )


def _emit_candidate_windows(
    batches: Batches, window: int, cover: DifferenceCover
) -> Iterator[pa.RecordBatch]:
    """Yield windows with a repeated anchor, keyed by digest only for the smallest id so far."""
    cache = DigestCache()
    for chunk in pieces(batches):
        words = _WordBatch(chunk)
        rows, positions = _decode_bitmaps(chunk["marks"])
        is_candidate = np.zeros(len(words.hashes), bool)
        for offset in range(cover.period):
            is_candidate[words.firsts[rows] + np.maximum(positions - offset, 0)] = True
        starts = np.flatnonzero(is_candidate & words.fits(window))
        digests, checksums = (
            hash_word_sequences(hashes[starts + offset] for offset in range(window))
            for hashes in (words.hashes, mix64(words.hashes))
        )
        order = np.argsort(digests)
        group_starts = find_run_starts(digests[order], checksums[order])
        ids = words.ids[words.rows[starts[order]]]
        first_idx = order[group_starts]
        _, min_ids = cache.meet(
            digests[first_idx],
            checksums[first_idx],
            np.minimum.reduceat(ids, group_starts),
        )
        is_duplicate = np.empty(len(starts), bool)
        is_duplicate[order] = ids > np.repeat(
            min_ids, np.diff(group_starts, append=len(ids))
        )
        columns = words.occurrences(starts, digests, is_duplicate, ~is_duplicate)
        yield pa.record_batch(
            columns | {"check": np.where(is_duplicate, 0, checksums.astype(np.int32))}
        )


def _remove_windows(
    texts: pa.Array, bitmaps: pa.ListArray, window: int
) -> pa.StructArray:
    """Remove the windows whose starts are set in ``bitmaps``. Unchanged texts are returned as null."""
    rows, positions = _decode_bitmaps(bitmaps)
    starts_by_row = np.split(positions, np.searchsorted(rows, np.arange(1, len(texts))))
    cleaned_texts, word_counts, spans = [], [], []
    for text, starts in zip(iter_text_bytes(texts), starts_by_row):
        byte_values = np.frombuffer(b" " + text, np.uint8)
        is_whitespace = (byte_values == 32) | (byte_values - 9 < 5)
        offsets = np.append(
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
        )
        removed = _merge_spans(starts, window)
        retained_ranges = np.concatenate(
            [[0], offsets[removed.ravel()], [len(text)]]
        ).reshape(-1, 2)
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in retained_ranges)
            if len(removed)
            else None
        )
        word_counts.append(len(offsets) - 1)
        spans.append(removed)
    span_starts, span_ends = np.concatenate(spans).T
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.binary()),
        n_words=pa.array(word_counts, pa.int64()),
        n_removed=pa.array([np.diff(removed).sum() for removed in spans], pa.int64()),
        spans=split_to_list_array(
            to_struct_array(start=span_starts, end=span_ends),
            np.array(list(map(len, spans))),
        ),
    )


def _merge_spans(starts: np.ndarray, window: int) -> np.ndarray:
    """Merge overlapping or adjacent windows at ``starts`` into ``[start, end)`` intervals."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    starts = np.sort(starts)
    gaps = np.diff(starts) > window
    return np.column_stack(
        [starts[np.append(True, gaps)], starts[np.append(gaps, True)] + window]
    )
