"""Hash word n-grams into CRC-32 buckets without building the n-gram strings.

The distinct words in a chunk of texts are added to an Aho-Corasick automaton, each wrapped in
delimiters and with its CRC and length as the payload. A scan emits the payloads in text order. CRCs
are linear, so an n-gram's CRC can be derived from the payloads of its words. The automaton is built
per input chunk, so it does not grow with the corpus vocabulary.
"""

import string
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np

from tenorwise.llm.shipping import BoundedCache

# The trie has one level per character, so longer words are replaced with short placeholders.
MAX_KEY_LENGTH = 256

PAYLOAD_DTYPE = np.dtype("<i8")

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

# Normalized text has no uppercase ASCII letters, so they are safe to use as sentinels.
_END_OF_TEXT = "E"
_WORD_PLACEHOLDER = "W{}"

_SPACE_CRC = np.uint32(zlib.crc32(b" "))


def compute_word_payloads(texts: Iterable[bytes]) -> np.ndarray:
    """Return each word's byte length and CRC (low 32 bits) in order, with a 0 after each text.

    Words are runs of ASCII letters, ASCII digits and non-ASCII bytes, with A to Z lowercased.
    """
    normalized_texts = (
        text.translate(_NORMALIZATION_TABLE).decode("latin-1") for text in texts
    )
    joined_text = " " + "".join(f"{text} {_END_OF_TEXT} " for text in normalized_texts)
    # Keep first-occurrence order, which tends to insert common words first. Their nodes are then
    # close together and at the front of each child list, which the automaton searches linearly.
    words = dict.fromkeys(joined_text.split(" "))
    for non_word in ("", _END_OF_TEXT):
        words.pop(non_word, None)

    automaton = ahocorasick.Automaton()
    placeholders = {}
    for word in words:
        payload = len(word) << 32 | zlib.crc32(word.encode("latin-1"))
        if len(word) > MAX_KEY_LENGTH:
            word = placeholders.setdefault(
                word, _WORD_PLACEHOLDER.format(len(placeholders))
            )
        automaton.add_word(f" {word} ", payload)
    automaton.add_word(f" {_END_OF_TEXT} ", 0)
    automaton.make_automaton()
    if placeholders:
        joined_text = " ".join(
            placeholders.get(word, word) for word in joined_text.split(" ")
        )

    return np.fromiter(map(itemgetter(1), automaton.iter(joined_text)), PAYLOAD_DTYPE)


def hash_ngrams(
    texts: Iterable[bytes], longest: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 1 to ``longest``, yield the text index and bucket of every word n-gram.

    The bucket is the CRC-32 of the words joined by single spaces, modulo ``buckets``.
    """
    return hash_ngrams_from_payloads(compute_word_payloads(texts), longest, buckets)


def hash_ngrams_from_payloads(
    payloads: np.ndarray, longest: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`hash_ngrams`, but takes the output of :func:`compute_word_payloads`."""
    crcs = payloads.astype(np.uint32)
    lengths = payloads >> 32
    is_word = lengths > 0
    text_indices = np.cumsum(~is_word)
    distinct_lengths = np.unique(np.append(lengths, 1))
    tables = np.concatenate(
        [_SHIFT_TABLE_CACHE[length] for length in distinct_lengths.tolist()]
    )
    word_offsets, space_offset = (
        np.searchsorted(distinct_lengths, sizes) * 1024 for sizes in (lengths, 1)
    )

    ngram_crcs, is_valid = crcs, is_word
    for position in range(longest):
        if position:
            prefix_crcs = (
                _shift_crcs(ngram_crcs[:-1], tables, space_offset) ^ _SPACE_CRC
            )
            ngram_crcs = (
                _shift_crcs(prefix_crcs, tables, word_offsets[position:])
                ^ crcs[position:]
            )
            is_valid = is_valid[:-1] & is_word[position:]
        yield text_indices[: len(ngram_crcs)][is_valid], ngram_crcs[is_valid] % buckets


def _shift_crcs(
    crcs: np.ndarray, tables: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each CRC's contribution to a longer string's CRC, using the table at its offset."""
    shifted = np.zeros_like(crcs)
    for byte_index in range(4):
        shifted ^= tables[offsets + (256 * byte_index + (crcs >> 8 * byte_index & 255))]
    return shifted


def _build_shift_table(length: int) -> np.ndarray:
    """Build the lookup table that shifts each of a CRC's four bytes past ``length`` more bytes."""
    zeros = bytes(length)
    shifted_bits = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    has_bit = np.arange(256)[:, None] >> np.arange(8) & 1
    table = np.bitwise_xor.reduce(shifted_bits.reshape(4, 1, 8) * has_bit, axis=2)
    return table.astype(np.uint32).ravel()


_SHIFT_TABLE_CACHE = BoundedCache(_build_shift_table, 1024)
