"""Exact BPE encoding by backtracking.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is unchanged when
re-encoded on its own. A word can therefore be encoded left to right: take the longest piece that is
compatible with the previous one, and backtrack at a dead end. Only one valid sequence reaches any
position, so a failed position is never retried and the algorithm runs in linear time.

The search is vectorized over the distinct words of a batch. A token is a piece id or, for an
out-of-vocabulary character, its code point offset by the vocabulary size.
"""

from collections.abc import Sequence
from itertools import chain, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa

from tenorwise.functions.arrow import to_vectors
from tenorwise.llm.piece_model import SPACE_SYMBOL, PieceType, PieceModel
from tenorwise.llm.shipping import BoundedCache

# Maximum number of token pair compatibility results cached per worker.
CACHED_PAIRS = 1 << 19

# With fewer unfinished words than this, vectorization does not pay off and a scalar loop is used.
FEW_WORDS = 32

_NO_TOKEN = -1


class BacktrackingEncoder:
    """Computes the BPE token ids for ``model`` without applying its merges to the text."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._texts = [piece.text.replace(SPACE_SYMBOL, " ") for piece in model.pieces]
        vocab = list(enumerate(model.pieces))
        self._byte_ids = {
            int(p.text[1:-1], 16): i for i, p in vocab if p.kind == PieceType.BYTE
        }
        normal_ids = (
            i
            for i, piece in vocab
            if piece.kind == PieceType.NORMAL and " " not in piece.text
        )
        ids = {self._texts[piece_id]: piece_id for piece_id in normal_ids}
        self._scores = {
            text: model.pieces[piece_id].score for text, piece_id in ids.items()
        }
        self._singles = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }

        # Skip unreachable pieces: those whose own characters do not merge back into them.
        multi_char_ids = {
            t: piece_id
            for t, piece_id in ids.items()
            if len(t) > 1 and self.merged(t) == [t]
        }
        self._matcher = ahocorasick.Automaton()
        self._lengths, self._shorter = (
            np.full(len(vocab) + 1, fill) for fill in (1, _NO_TOKEN)
        )
        for text, piece_id in multi_char_ids.items():
            self._matcher.add_word(text, piece_id)
            prefixes = (text[:end] for end in range(len(text) - 1, 1, -1))
            prefix_ids = (
                multi_char_ids[prefix]
                for prefix in prefixes
                if prefix in multi_char_ids
            )
            first_char_token = self._singles.get(
                ord(text[0]), len(vocab) + ord(text[0])
            )
            self._lengths[piece_id], self._shorter[piece_id] = len(text), next(
                prefix_ids, first_char_token
            )
        self._matcher.make_automaton()

        self._merging = np.fromiter(map(ord, set("".join(multi_char_ids))), np.uint32)
        self._spans_words = any(" " in text.lstrip(" ") for text in multi_char_ids)
        self._verdicts = BoundedCache(self._is_compatible, CACHED_PAIRS)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        normalized = [self.model.normalized(text) for text in texts]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        text_offsets = np.cumsum([0, *map(len, normalized)])
        word_offsets = self._cuts(code_points, text_offsets)
        buffers = [None, pa.py_buffer(4 * word_offsets), pa.py_buffer(code_points)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids_by_word = self._encode_distinct(words.dictionary).take(words.indices)
        encoded = _concat_list_groups(
            ids_by_word, np.searchsorted(word_offsets, text_offsets)
        )
        if self._byte_ids:
            return encoded
        return pa.array(
            map(self._without_unknown_runs, to_vectors(encoded)), encoded.type
        )

    def merged(self, text: str) -> list[str]:
        """Apply naive BPE to a short ``text``: merge the top-scoring pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    def _is_compatible(self, pair: int) -> bool:
        """Check whether the token in the low 32 bits of ``pair`` can follow the one in the high bits."""
        left, right = map(self._text_of, divmod(pair, 1 << 32))
        return self.merged(left + right) == [left, right]

    def _text_of(self, token: int) -> str:
        return (
            self._texts[token]
            if token < len(self._texts)
            else chr(token - len(self._texts))
        )

    def _ids_of(self, token: int) -> list[int]:
        if token < len(self._texts):
            return [token]
        unknown_id = self.model.unknown_id
        return [
            self._byte_ids.get(byte, unknown_id)
            for byte in self._text_of(token).encode()
        ]

    def _without_unknown_runs(self, ids: np.ndarray) -> np.ndarray:
        is_unknown = ids == self.model.unknown_id
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def _cuts(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that split texts into words, which can then be deduplicated.

        These are the ``text_offsets`` plus positions that no piece spans: both sides of a character
        that never merges and, in most models, the end of a word.
        """
        is_mergeable = np.isin(code_points, self._merging, kind="table")
        is_space = code_points == ord(" ")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~(is_mergeable[1:] & is_mergeable[:-1])
        if not self._spans_words:
            is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1) // 4
        code_points = np.frombuffer(words.buffers()[2], "<u4", offsets[-1])
        longest = self._longest_matches(code_points, offsets)
        end_tokens = _BacktrackingSearch(
            longest, self._lengths, self._shorter, self._verdicts
        ).run(offsets)
        end_positions = np.flatnonzero(end_tokens != _NO_TOKEN)
        tokens = pa.array(end_tokens[end_positions]).dictionary_encode()
        ids = pa.array(
            map(self._ids_of, tokens.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        return _concat_list_groups(
            ids.take(tokens.indices), np.searchsorted(end_positions, offsets)
        )

    def _longest_matches(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that starts at each character and stays within its word."""
        char_tokens = np.arange(
            max([int(code_points.max()), *self._singles]) + 1
        ) + len(self._texts)
        char_tokens[list(self._singles)] = list(self._singles.values())
        matches = (
            self._matcher.iter(code_points.tobytes().decode("utf-32-le"))
            if len(self._matcher)
            else ()
        )
        ends, match_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        starts = ends - self._lengths[match_ids] + 1
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        longest = char_tokens[code_points]
        np.maximum.at(
            longest,
            starts,
            np.where(word_idx[starts] == word_idx[ends], ends << 32 | match_ids, 0),
        )
        return np.append(longest & 0xFFFFFFFF, _NO_TOKEN)


def _concat_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class _BacktrackingSearch:
    """Backtracking search over many words stored contiguously.

    For each character, it tracks the selected token ending there, if any, and a bit that marks the
    position as a dead end. ``prefix_tokens`` maps each token to its longest proper prefix token.
    """

    def __init__(
        self,
        longest: np.ndarray,
        lengths: np.ndarray,
        prefix_tokens: np.ndarray,
        pair_cache: BoundedCache,
    ):
        self._longest = longest
        self._lengths = lengths
        self._shorter = prefix_tokens
        self._verdicts = pair_cache
        self._ending = np.full(len(longest), _NO_TOKEN)
        self._failed = np.zeros(len(longest) // 8 + 1, np.uint8)

    def run(self, offsets: np.ndarray) -> np.ndarray:
        """Return the token ending at each character of the words delimited by ``offsets``."""
        word_states = np.stack(
            [offsets[:-1], offsets[1:], offsets[:-1], self._longest[offsets[:-1]]]
        )
        while word_states.shape[1] >= FEW_WORDS:
            self._step(*word_states)
            word_states = word_states.compress(word_states[2] < word_states[1], axis=1)
        for state in word_states.T.tolist():
            self._finish(*state)
        return self._ending

    def _step(
        self, start: np.ndarray, stop: np.ndarray, pos: np.ndarray, token: np.ndarray
    ) -> None:
        """Advance each word: accept its ``token``, try a shorter one, or backtrack if none is left."""
        last_pos = pos + self._lengths.take(token, mode="clip") - 1
        prev_token = self._ending[pos - 1]
        is_dead_end = token == _NO_TOKEN
        is_valid = ~is_dead_end & (
            self._failed.take(last_pos >> 3, mode="clip") >> (last_pos & 7) & 1 == 0
        )
        to_check = np.flatnonzero(is_valid & (pos > start))
        pairs = pa.array(
            prev_token[to_check] << 32 | token[to_check]
        ).dictionary_encode()
        is_compatible = map(
            self._verdicts.__getitem__, pairs.dictionary.to_numpy().tolist()
        )
        is_valid[to_check] = np.fromiter(is_compatible, bool)[pairs.indices.to_numpy()]

        failed_pos = pos[is_dead_end] - 1
        np.bitwise_or.at(
            self._failed, failed_pos >> 3, (1 << (failed_pos & 7)).astype(np.uint8)
        )
        self._ending[failed_pos], self._ending[last_pos[is_valid]] = (
            _NO_TOKEN,
            token[is_valid],
        )
        pos[:] = np.where(
            is_valid,
            last_pos + 1,
            pos - is_dead_end * self._lengths.take(prev_token, mode="clip"),
        )
        prefix_token = self._shorter.take(
            np.where(is_dead_end, prev_token, token), mode="clip"
        )
        token[:] = np.where(is_valid, self._longest[pos], prefix_token)

    def _finish(self, start: int, stop: int, pos: int, token: int) -> None:
        """Run the scalar equivalent of ``_step`` on one word until it is fully encoded."""
        oov_index = len(self._lengths) - 1
        while pos < stop:
            prev_token = self._ending.item(pos - 1)
            if token == _NO_TOKEN:
                self._failed[pos - 1 >> 3] |= 1 << (pos - 1 & 7)
                self._ending[pos - 1] = _NO_TOKEN
                pos -= self._lengths.item(min(prev_token, oov_index))
                token = self._shorter.item(min(prev_token, oov_index))
                continue
            last_pos = pos + self._lengths.item(min(token, oov_index)) - 1
            has_failed = self._failed.item(last_pos >> 3) >> (last_pos & 7) & 1
            if (
                has_failed
                or pos > start
                and not self._verdicts[prev_token << 32 | token]
            ):
                token = self._shorter.item(min(token, oov_index))
            else:
                self._ending[last_pos] = token
                pos = last_pos + 1
                token = self._longest.item(last_pos + 1)
