"""A bidirectional FM-index over the word ids of one shard (Lam et al., 2009).

The occurrences of a phrase form one interval in the suffix array of the text, and an interval of the
same size in that of the reversed text. The forward Burrows-Wheeler transform gives the words before
the phrase and the intervals of the extended phrases; the reverse transform gives the words after
it. Each step also yields the interval in the opposite index, so a phrase can be extended in both
directions. Extension is vectorized over all phrases of the same length.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from tenorwise.llm.batches import find_run_starts

# The id that separates text segments. No phrase contains it.
SEPARATOR_ID = 0


class PhraseIntervals(NamedTuple):
    """Distinct equal-length phrases, one per row of ``words``, with forward and reverse intervals."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    reversed_starts: np.ndarray

    def where(self, selector: np.ndarray) -> Self:
        """Select phrases by boolean mask or index array."""
        return PhraseIntervals(*(values[selector] for values in self))

    def mirrored(self) -> Self:
        """Return the same phrases as they appear in the reversed text."""
        return PhraseIntervals(
            self.words[:, ::-1], self.counts, self.reversed_starts, self.starts
        )


@dataclass(frozen=True)
class FmIndex:
    """Stores the word ``before`` each sorted suffix of a text and ``after`` each sorted prefix."""

    before: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, depth: int) -> Self:
        """Index ``ids``, which must end in ``SEPARATOR_ID``, for phrases of up to ``depth`` words."""
        return cls(
            _burrows_wheeler_transform(ids, depth),
            _burrows_wheeler_transform(ids[::-1], depth),
        )

    def single_words(self) -> PhraseIntervals:
        """Return the intervals of all unigrams."""
        starts = find_run_starts(self._first_words)
        counts = np.diff(starts, append=len(self.before))
        words = self._first_words[starts]
        return PhraseIntervals(words[:, None], counts, starts, starts).where(
            words != SEPARATOR_ID
        )

    def extend_left(self, phrases: PhraseIntervals) -> PhraseIntervals:
        """Return all one-word left extensions of ``phrases``."""
        return self._extend(phrases, self.before)

    def extend_right(self, phrases: PhraseIntervals) -> PhraseIntervals:
        """Return all one-word right extensions of ``phrases``."""
        return self._extend(phrases.mirrored(), self.after).mirrored()

    @cached_property
    def _first_words(self) -> np.ndarray:
        return np.sort(self.before)

    def _extend(self, phrases: PhraseIntervals, bwt: np.ndarray) -> PhraseIntervals:
        # Label each suffix with the 1-based id of the phrase it starts with, or 0 if there is none.
        deltas = np.zeros(len(bwt) + 1, np.int32)
        phrase_ids = np.arange(1, len(phrases.counts) + 1, dtype=np.int32)
        deltas[phrases.starts] = phrase_ids
        deltas[phrases.starts + phrases.counts] -= phrase_ids
        # LF mapping: the k-th occurrence of a word in the BWT is the k-th suffix that starts with it.
        next_phrase_ids = np.cumsum(deltas, dtype=np.int32)[_stable_argsort(bwt)]

        starts = find_run_starts(self._first_words, next_phrase_ids)
        counts = np.diff(starts, append=len(bwt))
        matched_runs = np.flatnonzero(next_phrase_ids[starts])
        matched_runs = matched_runs[
            _stable_argsort(next_phrase_ids[starts[matched_runs]])
        ]
        starts = starts[matched_runs]
        counts = counts[matched_runs]
        parents = next_phrase_ids[starts] - 1
        added_words = self._first_words[starts]

        # In the opposite index, a phrase's extensions partition its interval in word id order.
        offsets = phrases.reversed_starts - (np.cumsum(phrases.counts) - phrases.counts)
        reversed_starts = np.cumsum(counts) - counts + offsets[parents]
        words = np.column_stack([added_words, phrases.words[parents]])
        return PhraseIntervals(words, counts, starts, reversed_starts).where(
            added_words != SEPARATOR_ID
        )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit ``values`` by sorting packed (value, index) pairs."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _burrows_wheeler_transform(ids: np.ndarray, depth: int) -> np.ndarray:
    """Return the word before each rotation of ``ids``, sorting rotations by their first ``depth`` words.

    Uses prefix doubling, so repetitive text costs no more than any other.
    """
    ranks = ids.astype(np.int64)
    order = _stable_argsort(ids)
    prefix_len = 1
    while prefix_len < depth:
        rank_pairs = ranks << 32 | np.roll(ranks, -prefix_len)
        order = np.argsort(rank_pairs)
        prefix_len = 2 * prefix_len
        if prefix_len < depth:
            ranks[order] = np.cumsum(np.diff(rank_pairs[order], prepend=0) != 0)
    return ids[order - 1]
