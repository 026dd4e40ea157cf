"""Ingestion jobs that load raw data, quarantine invalid records and save the valid ones."""

from pyspark.sql import DataFrame

from tenorwise.grid import TenorGrid
from tenorwise.operators.downloads import Download
from tenorwise.operators.quotes import get_current_quotes, get_quarantined_quotes
from tenorwise.operators.valuation import validate_positions
from tenorwise.plans.joins import Lookup
from tenorwise.sources.quote_files import read_files
from tenorwise.sources.results import ResultStore, run_concurrently


class BadInputError(ValueError):
    """Raised in strict mode for invalid input that would otherwise be reported and skipped."""


def require_empty_report(results: ResultStore, name: str) -> None:
    """Raise :class:`BadInputError` with the first row of the saved report ``name``, if it has any."""
    report = results.read(name)
    for row in report.orderBy(*report.columns).take(1):
        details = ", ".join(
            f"{column}={value!r}" for column, value in row.asDict().items()
        )
        raise BadInputError(
            f"{name.replace('_', ' ')}: {details}; see {results.path(name)}"
        )


def load_downloads(
    download_dir: str,
    manifest: DataFrame,
    grid: TenorGrid,
    results: ResultStore,
    strict: bool = False,
) -> DataFrame:
    """Load a download directory into ``file_quotes``, and report missing files and invalid lines.

    In ``strict`` mode, either problem fails the job before ``file_quotes`` is overwritten.
    """
    download = Download(read_files(results.spark, download_dir), manifest, grid)
    reports = {
        "absent_files": download.absent_files(),
        "quarantined_lines": download.quarantined_lines(),
    }
    if strict:
        results.write(**reports)
        for name in reports:
            require_empty_report(results, name)
        reports = {}
    results.write(file_quotes=download.quotes(), **reports)
    return results.read("file_quotes")


def load_feed(
    feed: DataFrame, manifest: DataFrame, grid: TenorGrid, results: ResultStore
) -> DataFrame:
    """Deduplicate the feed into ``current_quotes`` and quarantine invalid messages."""
    run_concurrently(
        results.spark,
        lambda: results.write(current_quotes=get_current_quotes(feed, manifest, grid)),
        lambda: results.write(
            quarantined_quotes=get_quarantined_quotes(feed, manifest, grid)
        ),
    )
    return results.read("current_quotes")


def screen_positions(
    positions: DataFrame,
    base_curves: DataFrame | Lookup,
    results: ResultStore,
    strict: bool = False,
) -> DataFrame:
    """Add a validation ``status`` to each position and quarantine the rejected ones.

    In ``strict`` mode, any rejected position fails the job.
    """
    validated_df = validate_positions(positions, base_curves)
    results.write(rejected_positions=validated_df.where("status <> 'accepted'"))
    if strict:
        require_empty_report(results, "rejected_positions")
    return validated_df
