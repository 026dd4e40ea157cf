"""Tests for the per-task digest cache, using the full input history as the reference."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorwise.llm.sent_digests import DigestCache

PIECES = st.dictionaries(
    st.tuples(st.integers(-5, 5), st.integers(0, 1)), st.integers(-9, 9)
)


def meet(cache, batch):
    rows = np.array(
        [(*key, min_id) for key, min_id in batch.items()], np.int64
    ).reshape(-1, 3)
    return dict(zip(batch, zip(*cache.meet(*rows.T))))


@settings(deadline=None)
@given(st.lists(PIECES, max_size=8), st.integers(1, 4))
def test_slot_collisions_cause_no_false_positives(batches, slots):
    cache = DigestCache(slots)
    history = defaultdict(list)
    for batch in batches:
        for key, (prior_count, min_id) in meet(cache, batch).items():
            history[key].append(batch[key])
            assert prior_count < len(history[key]) and min_id == min(
                history[key][-prior_count - 1 :]
            )


def test_digest_seen_twice_is_not_evicted():
    cache = DigestCache(slots=1)
    for batch in [{(7, 0): 5}, {(7, 0): 3, (8, 0): 1}, {(9, 0): 1}, {(7, 1): 1}]:
        meet(cache, batch)
    assert meet(cache, {(7, 0): 4}) == {(7, 0): (2, 3)}
