"""Tests for keyed tables, saved models, CSV import and export, and download directories."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tenorwise import Market
from tenorwise.jobs.csv_exchange import export_clean_panel
from tenorwise.jobs.loading import BadInputError, load_downloads, screen_positions
from tenorwise.sources.keyed_table import BUCKETS_CONFIG_KEY, PartitionSpec
from tenorwise.sources.quote_files import treasury_manifest, write_csv_files
from tenorwise.sources.results import MissingResultError
from tenorwise.sources.saved_stages import (
    IncompleteModelError,
    model_to_tables,
    read_model,
)
from tenorwise.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    GRID,
    make_base_curves,
    day,
    make_positions,
    make_quotes,
    random_panel,
    collect_sorted_rows,
)


@pytest.fixture
def table(results):
    return results.keyed("table", "key int, value string", ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key int, value string")


@pytest.fixture(scope="module")
def model(spark):
    return Market(
        make_quotes(spark, a=random_panel(30, seed=1), b=random_panel(30, seed=2))
    ).model


def test_upsert_replaces_all_rows_for_key(table, rows):
    assert collect_sorted_rows(table.read()) == []
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")), 0)
    table.upsert(rows((1, "e")), 1, remove=rows((1, None), (2, None)))
    table.upsert(rows((4, None)), 2)
    assert collect_sorted_rows(table.read(before=2)) == [(1, "e"), (3, "d")]
    table.upsert(rows((2, "f")), 3, remove=rows((3, None)))
    table.upsert(rows((2, "g")), 4)
    assert collect_sorted_rows(table.read()) == [(1, "e"), (2, "g"), (4, None)]
    assert sorted(path.name for path in Path(table.folder).iterdir()) == [
        "commit=3",
        "commit=4",
    ]


def test_upsert_keeps_highest_version_regardless_of_commit_order(results, rows):
    table = results.keyed("table", "key int, value string", ["key"], version=["value"])
    for commit, (first, second) in enumerate(["ba", "db", "ac", "cd"]):
        table.upsert(rows((1, first), (2, second)), commit)
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, "d")]


def test_only_affected_buckets_are_read_and_rewritten(
    spark, table, rows, three_buckets
):
    table.upsert(rows(*((key, "old") for key in range(130))), 0)
    initial_files = set(table.read().inputFiles())
    spark.conf.set(BUCKETS_CONFIG_KEY, "7")
    table.upsert(rows(), 1, remove=rows((5, None)))
    table.upsert(rows(), 2)
    assert collect_sorted_rows(table.read()) == [
        (key, "old") for key in range(130) if key != 5
    ]
    assert (
        len(initial_files) == 3
        and len(initial_files & set(table.read().inputFiles())) == 2
    )
    pruned = table.read(near=rows((7, None)))
    assert (7, "old") in collect_sorted_rows(pruned) and len(pruned.inputFiles()) == 1


def test_emptied_partition_stays_empty_and_prior_run_commits_are_retained(
    results, table, rows
):
    table.upsert(rows((1, "a")), 0)
    reopened = results.keyed("table", "key int, value string", ["key"])
    reopened.upsert(rows(), 1, remove=rows((1, None)))
    assert collect_sorted_rows(reopened.read()) == [] and collect_sorted_rows(
        reopened.read(before=1)
    ) == [(1, "a")]
    reopened.upsert(rows(), 2)
    assert (
        collect_sorted_rows(reopened.read()) == []
        and "commit=0" not in reopened.live_folders()
    )
    assert list(Path(table.folder, "commit=0").rglob("*.parquet"))


def test_random_upserts_and_deletes_match_reference_dict(spark, results, three_buckets):
    schema, rng, expected = "day date, key int, value int", random.Random(0), {}
    table = results.keyed(
        "table", schema, ["day", "key"], partitioning=PartitionSpec("key", "day")
    )
    keys = [(day(offset), key) for offset in (-1, 0, 40) for key in range(4)]
    for commit in range(6):
        upserted, deleted = (
            [(*key, commit) for key in rng.sample(keys, 4)] for _ in "ab"
        )
        upserts_df, deletes_df = (
            spark.createDataFrame(records, schema) for records in (upserted, deleted)
        )
        table.upsert(upserts_df, commit, remove=deletes_df)
        expected = {
            key: row for key, row in expected.items() if (*key, commit) not in deleted
        }
        expected |= {row[:2]: row for row in upserted}
        assert collect_sorted_rows(table.read()) == sorted(expected.values())


def test_replace_writes_only_changed_rows(table, rows):
    table.upsert(rows((1, "same"), (2, "old"), (3, None)), 0)
    table.replace(table.read(), rows((1, "same"), (2, None), (4, "new")), 1)
    assert collect_sorted_rows(table.changes(1)) == [
        (2, None, False),
        (3, None, True),
        (4, "new", False),
    ]


def test_commits_are_atomic_and_idempotent(table, rows):
    table.upsert(rows((1, "old")), 0)
    failing_df = rows((1, "bad")).withColumn(
        "value", raise_error("executor lost").cast("string")
    )
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(failing_df, 1)
    assert (
        collect_sorted_rows(table.read()) == [(1, "old")] and table.next_commit() == 1
    )
    table.upsert(rows((1, "new")), 1)
    table.upsert(rows((1, "again")), 1)
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_saved_model_round_trips_exactly(results, model):
    results.write(**model_to_tables(model, GRID))
    assert collect_sorted_rows(
        read_model(results, GRID).rows, *model.columns
    ) == collect_sorted_rows(model)


@pytest.mark.parametrize(
    "name, lost",
    [
        ("scaler", "tenor = '5Y'"),
        ("loadings", "tenor = '1M' AND pc = 3"),
        ("spectrum", "pc = 2"),
    ],
)
def test_incomplete_saved_model_is_rejected(results, model, name, lost):
    tables = model_to_tables(model, GRID)
    incomplete_df = tables.pop(name).where(f"NOT (curve_id = 'b' AND {lost})")
    results.write(**tables)
    with pytest.raises(MissingResultError, match=name):
        read_model(results, GRID)
    results.write(**{name: incomplete_df})
    with pytest.raises(IncompleteModelError, match="curve 'b'"):
        read_model(results, GRID)


def test_missing_and_empty_files_are_reported_by_name(spark, results, downloads):
    manifest = treasury_manifest(spark).replace("DGS2.csv", "elsewhere.csv")
    (downloads / "DGS5.csv").write_text("date,DGS5\n")
    load_downloads(str(downloads), manifest, GRID, results)
    assert export_clean_panel(str(downloads), manifest, GRID, results).isEmpty()
    assert collect_sorted_rows(results.read("absent_files")) == [
        ("treasury", "2Y", "elsewhere.csv")
    ]
    assert collect_sorted_rows(results.read("lost_curves"), "tenor", "reason") == [
        ("2Y", "absent_file"),
        ("5Y", "empty_file"),
    ]
    with pytest.raises(BadInputError, match="elsewhere.csv"):
        load_downloads(str(downloads), manifest, GRID, results, strict=True)


def test_strict_load_fails_on_malformed_line_and_preserves_existing_table(
    spark, results, downloads
):
    manifest = treasury_manifest(spark)
    loaded = collect_sorted_rows(
        load_downloads(str(downloads), manifest, GRID, results, strict=True)
    )
    # Simulate a corrupt download.
    (downloads / "DGS10.csv").write_text(f"date,DGS10\n{day(0)},4.0\n{day(1)},abc\n")
    with pytest.raises(BadInputError, match="DGS10.csv.*line_no=3.*junk_value"):
        load_downloads(str(downloads), manifest, GRID, results, strict=True)
    assert collect_sorted_rows(results.read("file_quotes")) == loaded


def test_write_csv_files_prevents_path_traversal(spark, tmp_path):
    names = ["plain (copy).csv", "../escape.csv", "/absolute.csv", ".hidden"]
    archive = spark.createDataFrame(
        [(name, "text") for name in names], INPUT_SCHEMAS["quote_files"]
    )
    write_csv_files(archive, str(tmp_path / "with space"))
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert [path.parent.name for path in files] == ["with space"] * 4
    assert names[0] in [path.name for path in files]


def test_rejected_positions_are_quarantined_with_all_columns(spark, results):
    positions = make_positions(spark, {}, {"kind": "future"})
    base = make_base_curves(spark, a=4.0)
    with pytest.raises(BadInputError, match="position_id=2.*bad_kind"):
        screen_positions(positions, base, results, strict=True)
    assert collect_sorted_rows(results.read("rejected_positions")) == [
        (*collect_sorted_rows(positions)[1], "bad_kind")
    ]
