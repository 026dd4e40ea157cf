"""Parse downloaded CSV files into typed quotes and report data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    expr,
    get,
    when,
)

from tenorwise.functions.parsing import parse_date, parse_yield, classify_quote
from tenorwise.grid import TenorGrid
from tenorwise.operators.quotes import QUOTE_KEY, SERIES_KEY
from tenorwise.plans.sizing import spread
from tenorwise.sources.folders import materialize_to_parquet
from tenorwise.sources.quote_files import sanitize_file_name


def parse_lines(files: DataFrame) -> DataFrame:
    """Split each ``csv_text`` into one row per ``line`` and parse its fields.

    Fields are split on commas, with no support for quoting. ``obs_date`` is null unless the first
    field is a valid date; ``yield_pct`` and ``status`` come from the second, and the rest are
    ignored. Blank lines are skipped. Line 1 is always treated as the header and has a null date.
    """
    raw_value = get("fields", 1)
    obs_date = when(col("line_no") > 1, parse_date(get("fields", 0)))
    lines_sql = (
        r"posexplode(split(replace(csv_text, '\r\n', '\n'), '\n')) AS (place, line)"
    )
    return (
        files.selectExpr("* EXCEPT (csv_text)", lines_sql)
        .where("place = 0 OR trim(line) <> ''")
        .selectExpr("*", "place + 1 AS line_no", "split(line, ',', 3) AS fields")
        .withColumns({"obs_date": obs_date, "yield_pct": parse_yield(raw_value)})
        .withColumn("status", classify_quote(raw_value, col("yield_pct")))
        .drop("place", "fields")
    )


class Download:
    """A set of downloaded ``files``, joined to the manifest and parsed once.

    Files that the manifest does not list for a tenor on the grid are ignored. The rest are
    shuffled as whole files, so all lines of a series are validated within one task.
    """

    def __init__(self, files: DataFrame, manifest: DataFrame, grid: TenorGrid):
        self._listed = manifest.where(grid.has_tenor()).drop("series_id")
        file_name = col("file_name")
        stored_as = explode(
            array_distinct(array(file_name, sanitize_file_name(file_name)))
        )
        matched_files = (
            files.withColumnRenamed("file_name", "stored_as")
            .join(self._listed.withColumn("stored_as", stored_as), "stored_as")
            .drop("stored_as")
            .transform(spread, *SERIES_KEY)
        )
        quote_window = "OVER (PARTITION BY curve_id, tenor, obs_date)"
        reason_sql = """CASE WHEN line_no = 1 THEN NULL
                         WHEN obs_date IS NULL THEN 'bad_date'
                         WHEN status = 'junk' THEN 'junk_value'
                         WHEN status = 'quoted' AND lowest < highest THEN 'conflicting_values'
                    END"""
        self._lines = materialize_to_parquet(
            parse_lines(matched_files)
            .selectExpr(
                "*",
                f"min(yield_pct) {quote_window} AS lowest",
                f"max(yield_pct) {quote_window} AS highest",
                f"line_no = min(line_no) {quote_window} AS opens_date",
            )
            .selectExpr(
                *QUOTE_KEY,
                "if(lowest = highest, lowest, NULL) AS yield_pct",
                "opens_date",
                "file_name",
                "line_no",
                f"{reason_sql} AS reason",
                "if(reason IS NULL, NULL, line) AS line",
            )
        )

    def quotes(self) -> DataFrame:
        """Return one quote per series and date, with a null yield if missing or conflicting."""
        deduplicated = self._lines.where("opens_date AND obs_date IS NOT NULL")
        return deduplicated.select(*QUOTE_KEY, "yield_pct")

    def quarantined_lines(self) -> DataFrame:
        """Return the lines rejected for ``bad_date``, ``junk_value`` or ``conflicting_values``."""
        invalid_lines = self._lines.where("reason IS NOT NULL")
        return invalid_lines.select("file_name", "line_no", "line", "reason").distinct()

    def absent_files(self) -> DataFrame:
        """Return the manifest entries whose files are missing or zero bytes long."""
        return self._listed.join(
            self._lines.where("line_no = 1"), "file_name", "left_anti"
        )

    def lost_curves(self) -> DataFrame:
        """Return the curves missing an entire tenor due to an ``absent_file`` or ``empty_file``."""
        date_counts = self._lines.groupBy("file_name").agg(
            count("obs_date").alias("dates")
        )
        return (
            self._listed.join(date_counts, "file_name", "left")
            .where("coalesce(dates, 0) = 0")
            .selectExpr(
                "* EXCEPT (dates)",
                "if(dates = 0, 'empty_file', 'absent_file') AS reason",
            )
        )


def check_manifest(files: DataFrame, manifest: DataFrame, grid: TenorGrid) -> DataFrame:
    """Check the manifest against the downloaded files and the grid, with one row per ``issue``.

    A manifest entry can be flagged as ``absent_file`` or ``empty_file``, and as ``unknown_tenor``.
    A curve can be flagged as ``missing_tenor``, and a downloaded file as ``unlisted_file``.
    """
    downloaded = files.selectExpr(
        "file_name",
        r"coalesce(csv_text RLIKE r'\A[^\n]*+\n[ \r\n]*+[^ \r\n]', false) AS has_lines",
    )
    file_issue = expr("""CASE WHEN curve_id IS NULL THEN 'unlisted_file'
                WHEN has_lines IS NULL THEN 'absent_file'
                WHEN NOT has_lines THEN 'empty_file' END""")
    tenor_issue = when(~grid.has_tenor(), "unknown_tenor")
    issue = explode(array_compact(array(file_issue, tenor_issue))).alias("issue")
    issues_by_file = manifest.join(downloaded, "file_name", "full").select(
        issue, "curve_id", "tenor", "file_name"
    )

    missing_tenors = grid.array("if(bool_or(tenor = '{tenor}'), NULL, '{tenor}')")
    issues_by_curve = (
        manifest.groupBy("curve_id")
        .agg(array_compact(missing_tenors).alias("lacking"))
        .selectExpr("'missing_tenor' AS issue", "curve_id", "explode(lacking) AS tenor")
    )
    return issues_by_file.unionByName(issues_by_curve, allowMissingColumns=True)
