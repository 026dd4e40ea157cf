"""Tests that streaming results are unaffected by interrupted batches or message arrival order."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, create_map, lit, signum

from tenorwise import Market, Tables
from tenorwise.jobs.training import train_model
from tenorwise.plans.lineage import get_checkpoint_dir
from tenorwise.sources import keyed_table, quote_files
from tenorwise.sources.quote_files import TREASURY_SERIES, treasury_manifest
from tenorwise.sources.results import ResultStore
from tenorwise.sources.schemas import INPUT_SCHEMAS
from tenorwise.streaming.quotes import (
    FeedOutages,
    FileCoverage,
    HourlyBars,
    CurrentQuotes,
)
from tenorwise.streaming.replay import write_feed_batch, read_feed_stream
from tenorwise.streaming.risk import BookRisk, FactorAlerts, PortfolioMarks, TradeMarks
from tests.support import (
    GRID,
    at_hour,
    make_base_curves,
    make_position_changes,
    day,
    make_feed_messages,
    make_positions,
    make_quotes,
    random_panel,
    to_pandas,
    collect_sorted_rows,
)

ALERT_START_DATE = date(2024, 10, 1)

# Each job class and the constructor arguments it takes after the result store.
JOBS = {
    "stream_quote_files": (FileCoverage, "manifest", "grid"),
    "stream_current_quotes": (CurrentQuotes, "manifest", "grid"),
    "stream_quote_bars": (HourlyBars, "manifest", "grid"),
    "stream_feed_outages": (FeedOutages,),
    "stream_portfolio_marks": (PortfolioMarks, "positions", "manifest", "grid"),
    "stream_factor_alerts": (FactorAlerts, "trained", "alert_from", "manifest", "grid"),
    "stream_book_risk": (BookRisk, "positions", "base", "grid"),
    "stream_trade_marks": (TradeMarks, "manifest"),
}

# Filters for each feed's first batch. Trades arrive ahead of quotes, and changes newest first.
FIRST_BATCH_FILTERS = {
    "quote_files": "file_name LIKE '%Y.csv'",
    "yield_quotes": "published_at < '2024-09-18 00:45:00Z'",
    "bond_trades": "traded_at < '2024-11-01'",
    "position_changes": "changed_at > '2025-01-02 01:30:00Z'",
}


@pytest.fixture(scope="module")
def inputs(spark, awkward):
    tables = Tables(spark, awkward.tables.folder)
    model_store = ResultStore(spark)
    market = Market.from_feed(tables)
    train_model(market, ALERT_START_DATE, model_store)
    return {
        "grid": tables.grid,
        "manifest": tables.manifest,
        "positions": tables.positions,
        "base": market.base,
        "trained": model_store,
        "alert_from": ALERT_START_DATE,
    }


def test_micro_batches_preserve_old_partitions_and_bound_commit_directories(
    spark, results, monkeypatch
):
    landing_dir = results.path("landing")
    table_dir = Path(results.path("standing_quotes"))
    job = CurrentQuotes(results, treasury_manifest(spark).cache(), GRID)
    initial_quotes = {
        (series, n): "1" for series in TREASURY_SERIES.values() for n in range(90)
    }
    updates = {("DGS10", 80 + batch % 20): str(batch) for batch in range(39)}
    write_feed_batch(
        make_feed_messages(spark, 0, initial_quotes).coalesce(1),
        "yield_quotes",
        landing_dir,
    )
    update_rows = [
        (n, "DGS10", day(80 + n % 20), str(n), at_hour(1 + n)) for n in range(39)
    ]
    writer = spark.createDataFrame(update_rows, INPUT_SCHEMAS["yield_quotes"]).write
    writer.option("maxRecordsPerFile", 1).parquet(landing_dir, mode="append")
    monkeypatch.setattr(quote_files, "BATCH_BYTES_PER_TASK", 1)
    original_write_note = keyed_table.write_note

    def fail_before_commit_marker(spark, path, text):
        assert "commit=17" not in path, "machine lost"
        original_write_note(spark, path, text)

    def get_january_mtimes() -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns
            for file in table_dir.rglob("_month=202401/*/*.parquet")
        }

    monkeypatch.setattr(keyed_table, "write_note", fail_before_commit_marker)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        job.start(
            read_feed_stream(spark, "yield_quotes", landing_dir)
        ).awaitTermination()
    initial_mtimes = get_january_mtimes()
    monkeypatch.setattr(keyed_table, "write_note", original_write_note)
    job.start(read_feed_stream(spark, "yield_quotes", landing_dir)).awaitTermination()

    assert (table_dir / "commit=40").is_dir() and len(list(table_dir.iterdir())) <= 20
    assert get_january_mtimes() == initial_mtimes and len(initial_mtimes) == 1
    tenor_to_series = create_map(
        *(lit(name) for pair in TREASURY_SERIES.items() for name in pair)
    )
    quotes = job.read().withColumn("series", tenor_to_series[col("tenor")])
    actual = collect_sorted_rows(quotes, "series", "obs_date", "yield_pct")
    assert actual == sorted(
        (s, day(n), float(text)) for (s, n), text in (initial_quotes | updates).items()
    )


def test_micro_batch_cleans_up_rdd_checkpoints(spark, results):
    job = FeedOutages(results)
    landing_dir = results.path("landing")
    write_feed_batch(
        make_feed_messages(spark, 0, {("DGS1", 0): "1"}), "yield_quotes", landing_dir
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    initial_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    job.start(read_feed_stream(spark, "yield_quotes", landing_dir)).awaitTermination()
    assert set(checkpoint_dir.rglob("rdd-*")) <= initial_checkpoints


def test_correction_retracts_alerts_raised_by_bad_quotes(spark, results):
    history = random_panel(60, seed=3)
    model_store = ResultStore(spark)
    train_model(Market(make_quotes(spark, treasury=history)), day(60), model_store)
    job = FactorAlerts(results, model_store, day(60), treasury_manifest(spark), GRID)
    flat_quotes = {
        (series, n): "4" for series in TREASURY_SERIES.values() for n in (60, 61, 62)
    }

    job.merge(
        make_feed_messages(
            spark, 1, flat_quotes | {(s, 61): "9" for s in TREASURY_SERIES.values()}
        ),
        1,
    )
    level_alerts = (
        job.read()
        .where("pc = 1")
        .select("obs_date", signum("sigmas"), "beyond_extreme")
    )
    assert sorted(level_alerts.collect()) == [(day(61), 1, True), (day(62), -1, True)]
    job.merge(
        make_feed_messages(spark, 2, {(s, 61): "4" for s in TREASURY_SERIES.values()}),
        2,
    )
    assert job.read().isEmpty()


def test_malformed_lines_in_streamed_files_are_quarantined(spark, results):
    job = FileCoverage(results, treasury_manifest(spark), GRID)
    # Simulate a corrupt download.
    text = f"date,DGS1\n{day(0)},4\n{day(1)},abc\nsoon,4"
    job.merge(
        spark.createDataFrame([("DGS1.csv", text)], INPUT_SCHEMAS["quote_files"]), 1
    )
    quarantined = collect_sorted_rows(job.quarantine.read(), "line_no", "reason")
    assert quarantined == [(3, "junk_value"), (4, "bad_date")]


def test_trade_as_of_join_handles_late_arriving_quotes(spark, results):
    job = TradeMarks(results, treasury_manifest(spark))
    trades = spark.createDataFrame(
        [
            {"trade_id": n, "traded_at": at_hour(n), "curve_id": "treasury"}
            for n in (9, 11, 30, 45)
        ],
        INPUT_SCHEMAS["bond_trades"],
    )
    quotes = make_feed_messages(spark, 10, {("DGS10", 0): "4.1"}).union(
        make_feed_messages(spark, 20, {("DGS10", 0): "4.2", ("DGS5", 0): "9"})
    )
    job.merge(trades.unionByName(quotes.limit(0), allowMissingColumns=True), 1)
    job.merge(trades.limit(0).unionByName(quotes, allowMissingColumns=True), 2)
    marks = collect_sorted_rows(job.read(), "trade_id", "yield_pct")
    assert marks == [(9, None), (11, 4.1), (30, 4.2), (45, None)]


def test_totals_retain_precision_after_extreme_notional_is_corrected(spark, results):
    initial_positions = make_positions(spark, {}, {"portfolio_id": 2})
    job = BookRisk(results, initial_positions, make_base_curves(spark, a=4.0), GRID)
    job.merge(make_position_changes(spark, (1, 3, "upsert", {"notional": 1e30})), 1)
    job.merge(
        make_position_changes(
            spark, (2, 3, "upsert", {"notional": 0.25}), (3, 2, "delete", {})
        ),
        2,
    )
    assert collect_sorted_rows(
        job.read(), "portfolio_id", "valued_count", "net_notional"
    ) == [(1, 2, 100.25)]
