"""Queries that ingest quotes from files and the feed, and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tenorwise.jobs.loading import load_downloads, load_feed
from tenorwise.jobs.merges import QuoteHistory
from tenorwise.market import Market
from tenorwise.operators import downloads, quality, quotes
from tenorwise.sources.results import ResultStore
from tenorwise.sources.tables import Tables


def load_quote_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the downloaded yield files into one typed table, tagged with curve and tenor."""
    tables = Tables(spark, data_dir)
    results = ResultStore(spark, output_dir)
    return load_downloads(
        tables.download_folder, tables.manifest, tables.grid, results, strict
    )


def current_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed to one quote per series and date, after corrections and withdrawals."""
    tables = Tables(spark, data_dir)
    return load_feed(
        tables.feed, tables.manifest, tables.grid, ResultStore(spark, output_dir)
    )


def quarantined_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid feed messages with their rejection reason, for follow-up with the provider."""
    tables = Tables(spark, data_dir)
    return quotes.get_quarantined_quotes(tables.feed, tables.manifest, tables.grid)


def quarantined_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloaded lines with an invalid date, an invalid value or conflicting values."""
    tables = Tables(spark, data_dir)
    return downloads.Download(
        tables.files, tables.manifest, tables.grid
    ).quarantined_lines()


def check_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing or unexpected entries across the manifest, files and tenor grid before a run."""
    tables = Tables(spark, data_dir)
    return downloads.check_manifest(
        tables.read("quote_files"), tables.manifest, tables.grid
    )


def merge_downloaded_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded quotes into the stored feed history and report inserts and updates."""
    tables = Tables(spark, data_dir)
    history = QuoteHistory(ResultStore(spark, output_dir))
    history.open(Market.from_feed(tables).quotes)
    return history.merge(
        downloads.Download(tables.files, tables.manifest, tables.grid).quotes()
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: date range and counts of messages, dates, missing and invalid values."""
    tables = Tables(spark, data_dir)
    return quality.profile_series(tables.feed, tables.manifest, tables.grid)


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each series and how much of each gap can be forward-filled."""
    market = Market.from_feed(Tables(spark, data_dir))
    return quality.find_quote_gaps(market.panel(), market.grid)


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more identical quotes in a series, which would understate shocks."""
    return quality.find_stale_runs(Market.from_feed(Tables(spark, data_dir)).quotes)


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes revised after first publication, with their revision count and lag."""
    tables = Tables(spark, data_dir)
    return quality.find_quote_revisions(tables.feed, tables.manifest, tables.grid)


def quote_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers relative to adjacent quotes, so typos do not become extreme scenarios."""
    return quality.detect_quote_spikes(Market.from_feed(Tables(spark, data_dir)).quotes)
