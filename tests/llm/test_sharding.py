"""Tests for stratified sharding: balance, contiguous slots, determinism and source proportions."""

import hashlib
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from tenorwise.llm import sharding
from tenorwise.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

SOURCE_SIZES = {"web": 400, "books": 120, "code": 43, None: 40}
ROWS = [
    (n, f"{source} {n}", source)
    for source, size in SOURCE_SIZES.items()
    for n in range(size)
]


def collect_shard_assignments(sharded):
    return sorted((row.shard, row.slot, row.text) for row in sharded.collect())


@pytest.fixture(scope="module")
def sharded(spark):
    return assign_shards(documents(spark, ROWS), shards=8)


def test_shards_have_contiguous_slots_and_preserve_source_proportions(sharded):
    rows = sharded.collect()
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) in (75, 76) and sorted(
            row.slot for row in shard_rows
        ) == list(range(len(shard_rows)))
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[source] - size / 8) < 2 for source, size in SOURCE_SIZES.items()
        )


def test_assignments_depend_on_seed_not_input_order(spark_without_broadcast, sharded):
    reordered_df = documents(spark_without_broadcast, ROWS[::-1]).repartition(5)
    assert (
        collect_shard_assignments(assign_shards(reordered_df, 8))
        == collect_shard_assignments(sharded)
        != collect_shard_assignments(assign_shards(reordered_df, 8, 1))
    )


def test_files_are_written_in_slot_order(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=50)
    files = sorted(tmp_path.glob("shards/shard=3/part=*/*.parquet"))
    texts = [text for file in files for text in pq.read_table(file)["text"].to_pylist()]
    assert len(files) == 2 and texts == [
        text for shard, _, text in collect_shard_assignments(sharded) if shard == 3
    ]


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [(n, "", f"site {n}" if n < 200 else "web") for n in range(800)]
    actual = assign_shards(documents(spark, rows), 4).where("source <> 'web'").collect()
    assert all(
        30 <= count <= 70 for count in Counter(row.shard for row in actual).values()
    )


def test_splitting_skewed_duplicates_across_tasks_preserves_assignments(
    spark_without_broadcast, monkeypatch
):
    docs = documents(spark_without_broadcast, ROWS + ROWS[:1] * 300)
    baseline = collect_shard_assignments(assign_shards(docs, 8))
    monkeypatch.setattr(sharding, "REPEATS_PER_TASK", 7)
    assert (
        collect_shard_assignments(assign_shards(docs, 8)) == baseline
        and len(baseline) == len(ROWS) + 300
    )
    assert {shard for shard, _, text in baseline if text == ROWS[0][1]} == set(range(8))


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (1, generate_text(0, 200_000), "a"),
        *[(2, "again", "b")] * 4,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "shard", "copies")
    actual = assign_shards(docs, 16).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        rows
    ) and preserves_conflicting_columns(actual)
    assert len({row.shard for row in actual}) == 7 and {row.slot for row in actual} == {
        0
    }


def test_empty_table(spark):
    assert assign_shards(documents(spark, [])).select("shard", "slot").collect() == []


def test_assignments_match_reference_implementation(sharded):
    def seeded_hash(*fields: bytes) -> int:
        """Compute Spark's ``xxhash64`` over the sharding seed 0 followed by ``fields``."""
        state = 42
        for field in (bytes(4), *fields):
            state = xxhash.xxh64_intdigest(field, state)
        return state - (state >> 63 << 64)

    def get_sort_key(row: tuple) -> int:
        record = {
            name: v
            for name, v in zip(("doc_id", "text", "source"), row)
            if v is not None
        }
        digest = hashlib.sha256(
            json.dumps(record, separators=(",", ":")).encode()
        ).digest()
        return seeded_hash(digest, (1).to_bytes(8, "little"))

    fractional_ranks = []
    for source, size in SOURCE_SIZES.items():
        offset = (
            seeded_hash(b"~" if source is None else f"+{source}".encode())
            % 2**20
            / 2**20
        )
        shuffled = sorted((row for row in ROWS if row[2] == source), key=get_sort_key)
        fractional_ranks += [
            ((rank - offset) / size, row[1]) for rank, row in enumerate(shuffled, 1)
        ]
    shards = defaultdict(list)
    for position, (_, text) in enumerate(sorted(fractional_ranks)):
        shards[8 * position // len(ROWS)].append(text)
    expected = [
        (shard, *entry) for shard, texts in shards.items() for entry in enumerate(texts)
    ]
    assert collect_shard_assignments(sharded) == expected
