"""Tests for merges into a stored table that is too large to shuffle."""

import pytest

from tenorwise.plans import sieve
from tenorwise.sources.keyed_table import BUCKETS_CONFIG_KEY, KeyedTable
from tenorwise.sources.schemas import TableLayout
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_flag_matching_keys_is_exact_even_with_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = spark.range(4000).selectExpr("id", "nullif(id div 2, 7) AS key")
    lookup_df = df.where("key % 3 = 0 OR key IS NULL")
    flagged_df = sieve.flag_matching_keys(df, lookup_df, ["key"], "found")
    assert collect_sorted_rows(flagged_df, "id", "found") == [
        (n, n // 2 % 3 == 0) for n in range(4000)
    ]


@pytest.mark.parametrize("buckets", [1, 3])
def test_in_place_table_is_written_without_repartitioning(spark, tmp_path, buckets):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONFIG_KEY, str(buckets))
    options = {
        "in_place": True,
        "layout": TableLayout("id long, half long", ("2 * half AS whole",)),
    }
    table = KeyedTable(session, str(tmp_path), "id long, whole long", ["id"], **options)
    table.upsert(session.range(200, numPartitions=4).selectExpr("id", "id AS half"), 0)
    assert len(list(tmp_path.rglob("*.parquet"))) == 4 * buckets

    table.upsert(
        session.range(1).selectExpr("id", "9L AS half"), 1, remove=session.range(198)
    )
    assert collect_sorted_rows(table.read()) == [(0, 18), (198, 396), (199, 398)]
    assert collect_sorted_rows(table.changes(1).where("NOT is_removed")) == [
        (0, 18, False)
    ]
    assert table.read(before=1).count() == 200
