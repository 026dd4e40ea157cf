"""A per-task cache of emitted digests, used for map-side combining before a shuffle."""

import numpy as np

# At 32 bytes per slot, the cache uses 32 MB regardless of input size.
NUM_SLOTS = 1 << 20


class DigestCache:
    """A direct-mapped cache of digests from earlier chunks, with their counts and minimum ids.

    Each digest maps to one slot and is never evicted after its first cache hit, so the most
    frequent digests are cached within a few chunks. A cache miss is treated as a new digest, so
    lookups can give false negatives but never false positives.
    """

    def __init__(self, slots: int = NUM_SLOTS):
        self._table = np.zeros((slots, 4), np.int64)

    def meet(
        self, digests: np.ndarray, checksums: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up and record a chunk's distinct (digest, checksum) pairs and their minimum ids.

        Returns:
            For each pair, the number of earlier chunks recorded for it and its minimum id so far.
        """
        slots = digests % len(self._table)
        cached_digests, cached_checksums, cached_ids, cached_counts = self._table.take(
            slots, axis=0
        ).T
        is_hit = (
            (cached_counts > 0)
            & (cached_digests == digests)
            & (cached_checksums == checksums)
        )
        seen_counts = np.where(is_hit, cached_counts, 0)
        min_ids = np.where(is_hit, np.minimum(cached_ids, ids), ids)
        entries = np.column_stack([digests, checksums, min_ids, seen_counts + 1])
        for write_mask in (~is_hit & (cached_counts < 2), is_hit):
            self._table[slots[write_mask]] = entries[write_mask]
        return seen_counts, min_ids
