"""Scalability tests: broadcast size checks, skew handling and reliable checkpoints."""

import re
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
)

from tenorwise import Market
from tenorwise.operators import bulk_repricing, portfolio_series, stress
from tenorwise.operators.cross_curve import find_most_correlated_curves
from tenorwise.operators.portfolios import compute_family_risk
from tenorwise.operators.repricing import aggregate_pnl, reprice
from tenorwise.plans import joins
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint, get_checkpoint_dir
from tenorwise.plans.ordering import with_row_number, with_running_max
from tenorwise.plans.sizing import (
    get_broadcast_threshold,
    collect_bounded,
    repartition_small_scan,
)
from tenorwise.queries.catalog import QUERIES
from tests.support import (
    GRID,
    assert_same_rows,
    make_base_curves,
    day,
    make_positions,
    to_pandas,
    collect_sorted_rows,
)


@pytest.fixture
def uncoalesced(spark):
    """A session with AQE partition coalescing disabled, to simulate a much larger dataset."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark, hot_key="0"):
    """Build a DataFrame in which a third of the rows have the key ``hot_key``."""
    return spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )


def largest_task_share(df) -> float:
    partition_sizes = to_pandas(df.groupBy(spark_partition_id()).count())["count"]
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize(
    "setting, size", [("-1", -1), ("2048", 2048), ("10b", 10), ("3MB", 3 << 20)]
)
def test_broadcast_threshold_parses_size_units(uncoalesced, setting, size):
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(uncoalesced) == size


@pytest.mark.parametrize("width, shuffled", [(1, False), (200, True)])
def test_lookup_is_broadcast_only_within_threshold(
    uncoalesced, plan_of, width, shuffled
):
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    payload_expr = f"array(array_repeat(id, {width})) AS load"
    lookup_df = uncoalesced.range(1000).selectExpr("id AS key", payload_expr)
    joined = Lookup(lookup_df, ["key"]).join_to(make_skewed_df(uncoalesced), "id")
    assert ("SortMergeJoin" in plan_of(joined)) == shuffled


@pytest.mark.parametrize(
    "load", ["binary({})", "map(id, {})", "to_variant_object(array({}))"]
)
def test_oversized_lookup_is_not_broadcast_for_any_column_type(spark, load):
    payload_expr = load.format("repeat(string(id % 10), 250000)")
    lookup = Lookup(
        spark.range(200).selectExpr("id AS key", f"{payload_expr} AS load"), ["key"]
    )
    assert lookup.metrics["bytes"] >= 50_000_000 and not lookup.fits_broadcast


@pytest.mark.parametrize(
    "how, hot",
    [("inner", "0"), ("left_semi", "0"), ("left", "NULL"), ("left_anti", "1")],
)
def test_salted_join_splits_hot_key_and_matches_unsalted_join(uncoalesced, how, hot):
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = make_skewed_df(uncoalesced, hot)
    lookup_df = uncoalesced.range(0, 1000, 2).selectExpr("id AS key", "-id AS found")
    joined = Lookup(lookup_df, ["key"]).join_to(fact_df, "id", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined) < 0.3


def test_salted_join_distributes_duplicate_rows(uncoalesced):
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates = uncoalesced.range(6400, numPartitions=64).selectExpr(
        "id div 6400 AS key"
    )
    joined = Lookup(uncoalesced.range(3).toDF("key"), ["key"]).join_to(
        duplicates, "key"
    )
    assert joined.count() == 6400 and largest_task_share(joined) < 0.3


def test_row_number_matches_window_function_for_skewed_group(uncoalesced):
    df = make_skewed_df(uncoalesced)
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        with_row_number(df, ["key"], ["id"], "place")
    ) == collect_sorted_rows(expected)


def test_running_max_propagates_across_buckets(spark):
    df = make_skewed_df(spark).selectExpr(
        "*",
        "id div 7 AS time",
        "id div 700 AS bucket",
        "if(id % 5 = 0, hash(id), NULL) AS value",
    )
    expected = df.withColumn(
        "value", F.max("value").over(Window.partitionBy("key").orderBy("time"))
    )
    output_filter = col("id") % 11 == 0
    actual = with_running_max(df, ["key"], "bucket", "time", "value", output_filter)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        expected.where(output_filter)
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    scan = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(scan, "id") is scan


def test_checkpoints_are_reliable_and_use_shared_directory(spark):
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_skewed_portfolio_is_aggregated_across_multiple_tasks(uncoalesced, monkeypatch):
    monkeypatch.setattr(portfolio_series, "OPEN_PORTFOLIOS", 1)
    curves = uncoalesced.range(200).selectExpr(
        "string(id) AS curve_id",
        "array_repeat(0D, 9) AS yields",
        "array(array_repeat(2500D, 9)) AS moves_bps",
    )
    positions = uncoalesced.range(6000).selectExpr(
        "id AS position_id",
        "if(id % 3 = 0, 0, id) AS portfolio_id",
        "string(id % 200) AS curve_id",
        "'bond' AS kind",
        "1D AS maturity_years",
        "10D AS notional",
        "0D AS coupon_rate",
        "1 AS payments_per_year",
    )
    partial_sums = portfolio_series.compute_salted_sums(positions, curves, GRID).where(
        "portfolio_id = 0"
    )
    assert largest_task_share(partial_sums) < 0.3
    series = to_pandas(
        portfolio_series.compute_portfolio_series(positions, curves, GRID)
    )
    assert len(series) == 4001 and max(series["counts"].str[0]) == 2000
    assert np.allclose(series.pnl.str[0], -2 * series["counts"].str[0])


@pytest.mark.parametrize("name", ["portfolio_scenario_pnl", "historical_var"])
def test_positions_are_shuffled_once_without_broadcast(awkward, plan_of, name):
    plan = plan_of(QUERIES[name](awkward.spark, awkward.tables.folder))
    shuffles = re.findall(
        r"\) Exchange\nInput .*notional.*\nArguments: (\w+\(\w+)", plan
    )
    # The first exchange only repartitions a scan that is too small to use all cores.
    assert shuffles == ["hashpartitioning(position_id", "hashpartitioning(curve_id"]


def test_large_scenario_set_is_not_collected_to_driver(
    spark_without_broadcast, monkeypatch
):
    spark = spark_without_broadcast
    shifts = spark.range(20_000).selectExpr(
        "string(id) AS scenario", "'1Y' AS tenor", "id / 10 AS shift_bps"
    )
    bill = make_positions(
        spark, {"maturity_years": 1.0, "payments_per_year": 1, "coupon_rate": 0.0}
    )
    monkeypatch.setattr(type(shifts), "collect", None)
    scenarios = stress.StressScenarios(shifts, GRID)
    totals = to_pandas(
        stress.compute_stress_totals(
            bill, make_base_curves(spark, a=0.0), scenarios, GRID
        )
    )
    assert len(totals) == 20_000
    assert np.allclose(
        totals.total_pnl, 100 / (1 + totals.scenario.astype(int) / 1e5) - 100
    )


def test_most_correlated_curves_match_brute_force_at_scale(spark):
    rng = np.random.default_rng(0)
    scores = pd.DataFrame(rng.normal(size=(200, 2000)), index=map(day, range(200)))
    days_since_start = np.arange(200)[:, None] - rng.integers(0, 130, 2000)
    scores = scores.where((days_since_start >= 0) & (days_since_start < 70)).rename(
        columns="{:04}".format
    )
    stacked = (
        scores.rename_axis(index="obs_date", columns="curve_id")
        .stack()
        .dropna()
        .rename("score")
    )
    scores_df = spark.createDataFrame(pa.table(stacked.reset_index())).withColumn(
        "pc", lit(1)
    )

    actual = to_pandas(
        find_most_correlated_curves(scores_df, block_bytes=8 * 200 * 300).orderBy(
            "curve_id", "place"
        )
    )
    correlations = scores.corr(min_periods=60).to_numpy(copy=True)
    np.fill_diagonal(correlations, np.nan)
    top_indices = np.argsort(-correlations, axis=1)[:, :5]
    assert list(actual.other_curve_id) == list(scores.columns[top_indices.ravel()])
    assert np.allclose(
        actual.correlation,
        np.take_along_axis(correlations, top_indices, axis=1).ravel(),
    )


@pytest.mark.parametrize("count", [2, 18])
def test_worst_pnl_with_small_batches_matches_row_level_repricing(
    awkward, monkeypatch, count
):
    monkeypatch.setattr(bulk_repricing, "BUNDLE_POSITIONS", 16)
    monkeypatch.setattr(joins, "PARTS_PER_TASK", 1)
    market = Market.from_feed(awkward.tables)
    positions = awkward.tables.positions
    curves = market.base_with(market.shifts).selectExpr(
        "*", "scenarios.shift_bps AS moves_bps"
    )
    batches, _ = bulk_repricing.batch_positions_by_curve(positions, curves)
    assert batches.agg(F.max(F.size("terms"))).first()[0] == 16

    bulk_pnl = bulk_repricing.compute_worst_pnl(positions, curves, market.grid, count)
    row_level_pnl = (
        aggregate_pnl(reprice(positions, curves, market.grid))
        .groupBy("portfolio_id", "curve_id")
        .agg(F.slice(sort_array(collect_list("total_pnl")), 1, count).alias("worst"))
    )
    actual, expected = (
        to_pandas(df.select("portfolio_id", "curve_id", posexplode("worst")))
        for df in (bulk_pnl, row_level_pnl)
    )
    assert_same_rows(actual, expected, lambda column: 1e-6)


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param([None, *range(299)], id="long chain"),
        pytest.param([36, *range(36), 5, 37, 38], id="long loop with a tail"),
        pytest.param(
            np.random.default_rng(0).integers(0, 205, 200).tolist(), id="random links"
        ),
    ],
)
def test_hierarchy_rollup_matches_brute_force_traversal(spark, parents):
    subtrees = {node: set() for node in range(len(parents))}
    cycle_nodes = set()
    for node in subtrees:
        ancestor = node
        while ancestor in subtrees and node not in subtrees[ancestor]:
            subtrees[ancestor].add(node)
            ancestor = parents[ancestor]
        if ancestor == node:
            cycle_nodes.add(node)

    portfolios = spark.createDataFrame(
        enumerate(parents), "portfolio_id long, parent_id long"
    )
    valuations = portfolios.selectExpr(
        "portfolio_id", "double(portfolio_id) AS price", "1D AS dv01"
    )
    risk = compute_family_risk(valuations, portfolios)
    actual = collect_sorted_rows(
        risk, "portfolio_id", "in_loop", "portfolio_count", "price"
    )
    assert actual == [
        (ancestor, ancestor in cycle_nodes, len(nodes), sum(nodes))
        for ancestor, nodes in subtrees.items()
    ]


def test_feed_scan_uses_column_pruning_and_predicate_pushdown(sample, plan_of):
    plan = plan_of(QUERIES["daily_changes"](sample.spark, sample.tables.folder))
    assert re.search(r"PushedFilters: \[.*IsNotNull\(obs_date\)", plan)
    assert "file_name" not in plan and "SinglePartition" not in plan
    assert plan.count("Arguments: hashpartitioning(curve_id") == 1


@pytest.mark.parametrize(
    "name", ["portfolio_scenario_pnl", "stress_pnl", "key_rate_dv01"]
)
def test_repricing_runs_in_jvm_with_pruning_and_pushdown(sample, plan_of, name):
    plan = plan_of(QUERIES[name](sample.spark, sample.tables.folder))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|instrument", plan
    )
    assert re.search(r"PushedFilters: \[.*In\(kind", plan) and "partial_sum" in plan


def test_regime_assignment_runs_in_jvm(sample, plan_of):
    plan = plan_of(QUERIES["curve_regimes"](sample.spark, sample.tables.folder))
    assert not re.search("Python|Arrow", plan)
