"""Align, forward-fill and filter quotes into complete daily curves."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    when,
)

from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.plans.sizing import spread
from tenorwise.settings import DEFAULT_SETTINGS, Settings


def align_tenors(
    quotes: DataFrame, grid: TenorGrid, keys: Sequence[str] = CURVE_KEY
) -> DataFrame:
    """Pivot quotes to one row per curve and date, with a ``quoted`` array that is null for gaps.

    ``quoted_count`` counts the non-null yields, and the ``has_row`` array flags the tenors that
    have an input row, with or without a yield.

    The downstream forward fill and differencing reuse the single shuffle by curve. A curve has at
    most one quote per tenor and date, so it always fits in one task.
    """
    slot_cases = " ".join(grid.each("WHEN '{tenor}' THEN {i}"))
    return (
        quotes.withColumn("slot", expr(f"CASE tenor {slot_cases} END"))
        .transform(spread, "curve_id")
        .groupBy(*keys, "obs_date")
        .agg(
            grid.array("max(if(slot = {i}, yield_pct, NULL))").alias("quoted"),
            grid.array("bool_or(slot = {i})").alias("has_row"),
            # Counting array elements instead would make planning time exponential in tenor count.
            expr("int(count(slot, yield_pct)) AS quoted_count"),
        )
    )


def align_tenors_as_of(
    versions: DataFrame, grid: TenorGrid, cutoffs: Sequence[date]
) -> DataFrame:
    """Build the aligned panel as of each ``cutoff`` from versioned quotes.

    ``first_seen`` is a 1-based index into ``cutoffs``. Each row is exploded to the cutoffs at
    which it is valid only after the shuffle.
    """
    version_window = "OVER (PARTITION BY obs_date, curve_id ORDER BY first_seen)"
    # The struct distinguishes a withdrawn quote (null field) from no update (null struct).
    update_sql = "if(has_row[{i}], struct(quoted[{i}] AS pct), NULL)"
    return (
        align_tenors(versions, grid, ("curve_id", "first_seen"))
        .select(
            "curve_id",
            "obs_date",
            "first_seen",
            grid.array(f"(last({update_sql}, true) {version_window}).pct").alias(
                "quoted"
            ),
            expr(
                f"lead(first_seen, 1, {len(cutoffs) + 1}) {version_window} - first_seen AS lifetime"
            ),
        )
        .withColumn("quoted_count", array_size(array_compact("quoted")))
        .withColumn(
            "cutoff", explode(F.slice(lit(list(cutoffs)), "first_seen", "lifetime"))
        )
    )


def classify_dates(
    panel: DataFrame,
    grid: TenorGrid,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = CURVE_KEY,
) -> DataFrame:
    """Forward-fill short gaps in an aligned panel and classify each date in ``verdict``.

    A ``thin`` date has too few quotes. It is excluded first, so its quotes never fill other dates
    and it does not count toward the fill limit. An ``incomplete`` date still has a gap after
    filling, though its observed quotes do fill later dates. All other dates are ``clean``.
    """
    fill_window = (
        f"PARTITION BY {', '.join(keys)}, thin ORDER BY obs_date"
        f" ROWS {settings.fill_limit} PRECEDING"
    )
    verdict = (
        when(col("thin"), "thin")
        .when(grid.total("yields[{i}]").isNull(), "incomplete")
        .otherwise("clean")
    )
    return (
        panel.withColumn("thin", col("quoted_count") < settings.min_tenors)
        .withColumn(
            "yields", grid.array(f"last(quoted[{{i}}], true) OVER ({fill_window})")
        )
        .withColumns({"filled": grid.array("quoted[{i}] IS NULL"), "verdict": verdict})
        .drop("thin")
    )


def filter_clean_dates(
    classified: DataFrame, keys: Sequence[str] = CURVE_KEY
) -> DataFrame:
    """Return the clean dates of a classified panel, with the ``yields`` and ``filled`` arrays."""
    return classified.where("verdict = 'clean'").select(
        *keys, "obs_date", "yields", "filled"
    )


def dropped_dates(classified: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return the dates dropped by cleaning, with the ``reason`` and the missing tenors."""
    missing_tenors = grid.array(
        "if(if(verdict = 'thin', quoted, yields)[{i}] IS NULL, '{tenor}', NULL)"
    )
    return classified.where("verdict <> 'clean'").select(
        "curve_id",
        "obs_date",
        col("verdict").alias("reason"),
        "quoted_count",
        concat_ws(",", missing_tenors).alias("lacking_tenors"),
    )


def clean_curves(
    quotes: DataFrame, grid: TenorGrid, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Align, forward-fill and filter quotes into one complete curve per clean date."""
    return filter_clean_dates(
        classify_dates(align_tenors(quotes, grid), grid, settings)
    )


def explode_curves_by_tenor(curves: DataFrame, grid: TenorGrid) -> DataFrame:
    """Convert clean curves to long format, with one row per tenor."""
    return grid.unpack(
        curves, "curve_id", "obs_date", "tenor", yield_pct="yields", filled="filled"
    )


def build_cleaning_audit(classified: DataFrame, grid: TenorGrid) -> DataFrame:
    """Count each curve's dates by ``verdict`` and the forward-filled values on its clean dates."""
    return classified.groupBy("curve_id").agg(
        count("*").alias("raw_dates"),
        expr("count_if(verdict = 'thin') AS sparse_dates"),
        expr("count_if(verdict = 'incomplete') AS incomplete_dates"),
        expr("count_if(verdict = 'clean') AS clean_dates"),
        expr(
            f"sum(if(verdict = 'clean', {len(grid)} - quoted_count, 0)) AS filled_values"
        ),
    )


def profile_panel(classified: DataFrame, grid: TenorGrid) -> DataFrame:
    """Report date count, tenor count and date range for each curve's ``raw`` and ``clean`` panel."""

    def build_profile_sql(panel_name: str, condition: str, tenor_count_sql: str) -> str:
        return f"""struct('{panel_name}' AS panel,
                          count_if({condition}) AS date_count,
                          bigint({tenor_count_sql}) AS tenor_count,
                          min(if({condition}, obs_date, NULL)) AS first_date,
                          max(if({condition}, obs_date, NULL)) AS last_date)"""

    raw_sql = build_profile_sql(
        "raw", "true", " + ".join(grid.each("int(bool_or(has_row[{i}]))"))
    )
    clean_sql = build_profile_sql(
        "clean", "verdict = 'clean'", f"if(any(verdict = 'clean'), {len(grid)}, 0)"
    )
    return (
        classified.groupBy("curve_id")
        .agg(expr(f"array({raw_sql}, {clean_sql}) AS panels"))
        .select("curve_id", inline("panels"))
    )


def diff_curves(old: DataFrame, new: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return the points ``inserted``, ``updated`` or ``deleted`` between two sets of curves."""
    old_renamed = old.withColumnsRenamed(
        {"yields": "old_yields", "filled": "old_filled"}
    )
    changed_dates = (
        old_renamed.join(new, ["curve_id", "obs_date"], "full")
        .where("NOT (old_yields <=> yields AND old_filled <=> filled)")
        .selectExpr(
            "*",
            """CASE WHEN old_yields IS NULL THEN 'inserted'
                    WHEN yields IS NULL THEN 'deleted' ELSE 'updated' END AS outcome""",
        )
    )
    points = grid.unpack(
        changed_dates,
        "curve_id",
        "obs_date",
        "tenor",
        "outcome",
        old_yield_pct="old_yields",
        new_yield_pct="yields",
        was_filled="old_filled",
        is_filled="filled",
    )
    return points.where(
        "NOT (old_yield_pct <=> new_yield_pct AND was_filled <=> is_filled)"
    ).drop("was_filled", "is_filled")
