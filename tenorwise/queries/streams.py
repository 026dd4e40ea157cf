"""Queries that replay archived feeds through the streaming jobs, out of order and with restarts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorwise.jobs.training import train_model
from tenorwise.market import Market
from tenorwise.operators.curves import base_curves
from tenorwise.sources.results import ResultStore
from tenorwise.sources.tables import Tables
from tenorwise.streaming.quotes import (
    FeedOutages,
    FileCoverage,
    HourlyBars,
    CurrentQuotes,
)
from tenorwise.streaming.replay import replay
from tenorwise.streaming.risk import BookRisk, FactorAlerts, PortfolioMarks, TradeMarks


def stream_quote_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest yield files as they arrive and track which curve dates have enough tenors."""
    tables = Tables(spark, data_dir)
    job = FileCoverage(ResultStore(spark, output_dir), tables.manifest, tables.grid)
    return replay(job, tables, deliveries=3)


def stream_current_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of current quotes, handling duplicates, corrections and late messages."""
    tables = Tables(spark, data_dir)
    job = CurrentQuotes(ResultStore(spark, output_dir), tables.manifest, tables.grid)
    return replay(job, tables, deliveries=3)


def stream_quote_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each series' same-day quotes into hourly OHLC bars."""
    tables = Tables(spark, data_dir)
    return replay(
        HourlyBars(ResultStore(spark, output_dir), tables.manifest, tables.grid), tables
    )


def stream_feed_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect feed outages in which a series has no messages for longer than a weekend."""
    return replay(FeedOutages(ResultStore(spark, output_dir)), Tables(spark, data_dir))


def stream_portfolio_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Revalue portfolios as quotes arrive, updating their value, DV01 and one-day P&L."""
    tables = Tables(spark, data_dir)
    results = ResultStore(spark, output_dir)
    return replay(
        PortfolioMarks(results, tables.positions, tables.manifest, tables.grid), tables
    )


def stream_factor_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = date(2024, 10, 1),
) -> DataFrame:
    """Train and save a factor model, then alert on each later move that exceeds two sigmas."""
    tables = Tables(spark, data_dir)
    results = ResultStore(spark, output_dir)
    model_store = ResultStore(spark, results.path("model"))
    train_model(Market.from_feed(tables), trained_until, model_store)
    job = FactorAlerts(
        results, model_store, trained_until, tables.manifest, tables.grid
    )
    return replay(job, tables)


def stream_book_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each portfolio's position counts, value and DV01 as its positions change."""
    tables = Tables(spark, data_dir)
    results = ResultStore(spark, output_dir)
    base_df = base_curves(Market.from_feed(tables).clean())
    return replay(
        BookRisk(results, tables.positions, base_df, tables.grid), tables, deliveries=3
    )


def stream_trade_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each trade with its curve's latest 10Y quote published as of the trade time."""
    tables = Tables(spark, data_dir)
    return replay(TradeMarks(ResultStore(spark, output_dir), tables.manifest), tables)
