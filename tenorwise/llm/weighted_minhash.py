"""Improved consistent weighted sampling (Ioffe, 2010) and exact weighted Jaccard matching."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tenorwise.llm.batches import GOLDEN_GAMMA, mix64

_FEATURES_PER_CHUNK = 256
_UNIFORM_BITS = 21


class ShingleVector(NamedTuple):
    """A text's shared ``shingles`` and ``weights``, plus the ``private`` weight unique to it.

    Texts already known to be in the same connected component may share a ``node``.
    """

    node: int
    shingles: np.ndarray
    weights: np.ndarray
    private: float


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return ``count`` sample hashes, each with collision probability equal to weighted Jaccard.

    For each sample, a feature draws ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``, seeded
    independently of the other features. Its level is ``t = floor(ln(weight) / r + beta)``, and the
    sample is the (feature, level) pair that minimizes ``ln(c) - r * (t - beta + 1)``.
    """
    sample_idx = np.arange(count)
    seeds = mix64((sample_idx[:, None].astype(np.uint64) + 1) * GOLDEN_GAMMA)
    min_cost = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_CHUNK):
        chunk = slice(start, start + _FEATURES_PER_CHUNK)
        state = mix64(features[chunk].view(np.uint64) ^ seeds)
        next_state = mix64(state + GOLDEN_GAMMA)
        r = -np.log(_extract_uniform(state, 0) * _extract_uniform(state, 1))
        c = -np.log(_extract_uniform(next_state, 0) * _extract_uniform(next_state, 1))
        beta = _extract_uniform(state, 2)
        level = np.floor(np.log(weights[chunk]).astype(np.float32) / r + beta)
        cost = np.log(c) - r * (level - beta + 1)
        min_idx = sample_idx, cost.argmin(axis=1)
        chunk_samples = state[min_idx] + level[min_idx].astype(np.int64).view(np.uint64)
        samples = np.where(cost[min_idx] < min_cost, chunk_samples, samples)
        min_cost = np.minimum(cost[min_idx], min_cost)
    return mix64(samples)


def _extract_uniform(state: np.ndarray, field_index: int) -> np.ndarray:
    """Convert one of the three bit fields in a 64-bit random state to a uniform value in (0, 1)."""
    bits = (state >> field_index * _UNIFORM_BITS).astype(np.int32) & (
        1 << _UNIFORM_BITS
    ) - 1
    return (bits.astype(np.float32) + 0.5) * 0.5**_UNIFORM_BITS


def find_spanning_edges(
    vectors: Sequence[ShingleVector], threshold: float
) -> list[tuple[int, int]]:
    """Return edges from the first ``node`` of each connected component to its other nodes.

    Vectors are connected when their weighted Jaccard similarity (the sum of element-wise minima
    over the sum of maxima) reaches ``threshold``. A pair is skipped only if it is already in the
    same component, or if its total weights alone rule out a match.
    """
    _, first_indices, inverse_indices, _ = np.unique_all(
        [vector.node for vector in vectors]
    )
    labels = first_indices[inverse_indices]
    sizes = np.array([len(vector.shingles) for vector in vectors])
    shared_weights = np.array([vector.weights.sum() for vector in vectors])
    total_weights = shared_weights + [vector.private for vector in vectors]
    unique_shingles, shingle_indices = np.unique_inverse(
        np.concatenate([vector.shingles for vector in vectors])
    )
    shingle_indices = np.split(shingle_indices, np.cumsum(sizes)[:-1])
    dense_weights = np.zeros(len(unique_shingles))
    for i, vector in enumerate(vectors):
        required_overlap = (
            (total_weights[:i] + total_weights[i]) * threshold / (1 + threshold)
        )
        candidates = np.flatnonzero(
            np.minimum(shared_weights[:i], shared_weights[i]) >= required_overlap
        )
        dense_weights[shingle_indices[i]] = vector.weights
        # Try one candidate first: for near-duplicates it matches, so most others can be skipped.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[labels[batch] != labels[i]]
            if not len(batch):
                continue
            min_weights = np.minimum(
                dense_weights[np.concatenate([shingle_indices[j] for j in batch])],
                np.concatenate([vectors[j].weights for j in batch]),
            )
            overlaps = np.add.reduceat(
                min_weights, np.cumsum(sizes[batch]) - sizes[batch]
            )
            if len(matches := batch[overlaps >= required_overlap[batch]]):
                merge_mask = np.zeros(len(vectors), bool)
                merge_mask[labels[[i, *matches]]] = True
                labels[merge_mask[labels]] = merge_mask.argmax()
        dense_weights[shingle_indices[i]] = 0
    edges = ((vectors[root].node, vector.node) for root, vector in zip(labels, vectors))
    return [(src, dst) for src, dst in edges if src != dst]
