"""Tests that task sizes stay bounded as tables grow and that repeated shuffles are minimized."""

import re

import pytest

from tenorwise.operators import ledger
from tenorwise.plans import sizing
from tenorwise.queries.catalog import QUERIES
from tenorwise.sources.keyed_table import KeyedTable
from tenorwise.sources.results import ResultStore
from tenorwise.streaming.quotes import HourlyBars
from tests.support import GRID, make_base_curves


@pytest.fixture
def shuffles(capsys):
    """List the keys and partition count of each shuffle in a query plan, starting from the scan."""

    def list_shuffles(df) -> list[tuple[str, int]]:
        df.explain("formatted")
        plan = re.sub(r"#\d+L?| ASC NULLS FIRST", "", capsys.readouterr().out)
        matches = re.findall(r"Arguments: \w+partitioning\((.*), (\d+)\),", plan)
        return [(keys, int(partition_count)) for keys, partition_count in matches]

    return list_shuffles


def build_query(dataset, name: str):
    return QUERIES[name](dataset.spark, dataset.tables.folder)


def test_ledger_partition_count_scales_with_trade_days(awkward, monkeypatch, shuffles):
    baseline = dict(shuffles(build_query(awkward, "ledger_pnl_attribution")))[
        "curve_id, _salt"
    ]
    monkeypatch.setattr(ledger, "MARKS_PER_TASK", 100)
    assert (
        dict(shuffles(build_query(awkward, "ledger_pnl_attribution")))[
            "curve_id, _salt"
        ]
        > baseline
    )


def test_partition_count_is_proportional_to_input_file_size(
    spark, tmp_path, monkeypatch
):
    spark.range(5000, numPartitions=1).write.parquet(str(tmp_path), mode="append")
    (file,) = tmp_path.glob("*.parquet")
    monkeypatch.setattr(sizing, "SCANNED_BYTES_PER_TASK", file.stat().st_size // 20)
    df = spark.read.parquet(str(tmp_path))
    assert sizing.spread(df, "id").rdd.getNumPartitions() == 20
    assert sizing.estimate_task_count(df.union(df).distinct()) == 40
    assert sizing.estimate_task_count(spark.range(10**12)) == sizing.get_parallelism(
        spark
    )


def test_stale_quote_partition_count_scales_with_feed_size(
    sample, monkeypatch, shuffles
):
    monkeypatch.setattr(sizing, "SCANNED_BYTES_PER_TASK", 1000)
    assert (
        dict(shuffles(build_query(sample, "stale_quote_runs")))["curve_id, tenor"] > 100
    )


def test_small_portfolio_series_are_shuffled_once(sample, shuffles):
    shuffle_keys = [
        keys for keys, _ in shuffles(build_query(sample, "validate_factor_model"))
    ]
    assert "portfolio_id" in shuffle_keys and "portfolio_id, _salt" not in shuffle_keys


def test_stress_range_partition_count_scales_with_positions(
    sample, monkeypatch, shuffles
):
    monkeypatch.setattr(sizing, "SCANNED_BYTES_PER_TASK", 10_000)
    partition_counts = dict(shuffles(build_query(sample, "stress_limit_usage")))
    assert partition_counts[
        "curve_id, portfolio_id, position_id"
    ] > sizing.get_parallelism(sample.spark)


def test_attribution_groups_by_instrument_not_scenario(sample, shuffles):
    keys, _ = shuffles(build_query(sample, "key_scenario_attribution"))[-1]
    assert "instrument" in keys and "shock_type" not in keys


def test_ticks_are_repartitioned_before_bar_aggregation(awkward, monkeypatch, capsys):
    original_upsert = KeyedTable.upsert

    def upsert_spy(table, rows, commit):
        if "open_pct" in rows.columns:
            rows.explain()
        original_upsert(table, rows, commit)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    tables = awkward.tables
    HourlyBars(ResultStore(awkward.spark), tables.manifest, tables.grid).merge(
        tables.feed, 1
    )
    (bar_exchange,) = re.findall(
        r"Exchange hashpartitioning\(obs_date.*", capsys.readouterr().out
    )
    assert "REPARTITION_BY_NUM" in bar_exchange


def test_deduplication_partition_count_scales_with_trades(
    awkward, monkeypatch, shuffles
):
    partition_counts = []
    original_checkpoint = ledger.checkpoint_measured

    def checkpoint_spy(trades, **metrics):
        partition_counts.append(shuffles(trades)[-1][1])
        return original_checkpoint(trades, **metrics)

    monkeypatch.setattr(ledger, "checkpoint_measured", checkpoint_spy)
    monkeypatch.setattr(sizing, "SCANNED_BYTES_PER_TASK", 100)
    curves = make_base_curves(awkward.spark, a=1.0).withColumnRenamed(
        "base_date", "obs_date"
    )
    ledger.TradeLedger(awkward.tables.trades, curves, GRID)
    assert partition_counts[0] > 5 * sizing.get_parallelism(awkward.spark)
