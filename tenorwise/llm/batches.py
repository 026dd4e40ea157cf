"""Helpers for reading Arrow text batches in size-bounded chunks and hashing their words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with at most ``CHUNK_BYTES`` of ``text`` plus one row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*find_run_starts(end_offsets // CHUNK_BYTES), len(batch)]
        ):
            yield batch.slice(start, end - start)


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_text_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_text_bytes(texts))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_word_sequences(word_hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Return a signed hash of each word sequence, given one array of hashes per word position."""
    word_hashes = iter(word_hashes)
    combined = next(word_hashes).copy()
    for position_hashes in word_hashes:
        combined *= GOLDEN_GAMMA
        combined += position_hashes
    return mix64(combined).view(np.int64)
