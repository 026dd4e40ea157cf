"""Serialize factor models and read saved long-format tables back into the array layout."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tenorwise.grid import CURVE_KEY, TenorGrid
from tenorwise.operators.factors import explode_loadings_by_tenor
from tenorwise.plans.joins import Lookup
from tenorwise.plans.sizing import spread
from tenorwise.sources.results import ResultStore


class IncompleteModelError(ValueError):
    """Raised when a saved factor model is missing a tenor or component for a curve."""


def model_to_tables(model: DataFrame, grid: TenorGrid) -> dict[str, DataFrame]:
    """Split a model into its ``scaler``, ``loadings`` and ``spectrum`` tables for saving."""
    scaler = grid.unpack(
        model.where("pc = 1"), "curve_id", "tenor", mean="means", scale="scales"
    )
    return {
        "scaler": scaler,
        "loadings": explode_loadings_by_tenor(model, grid),
        "spectrum": model,
    }


def read_model(results: ResultStore, grid: TenorGrid) -> Lookup:
    """Read the model, validating that all three tables cover every curve, component and tenor."""
    model_tables = [results.read(name) for name in ("scaler", "loadings", "spectrum")]
    curve_window = Window.partitionBy("curve_id")
    # Scaler rows have a null pc and form their own group. The window copies their values to each pc.
    model = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), model_tables)
        .repartition("curve_id")
        .groupBy("curve_id", "pc")
        .agg(
            *[
                grid.pack(name).alias(f"{name}s")
                for name in ("mean", "scale", "loading")
            ],
            *[
                F.max(name).alias(name)
                for name in ("variance_ratio", "std_dev", "change_count")
            ],
        )
        .withColumns(
            {name: F.max(name).over(curve_window) for name in ("means", "scales")}
        )
        .withColumn("components", count("pc").over(curve_window))
        .where("pc IS NOT NULL OR components = 0")
    )
    has_nulls = (
        grid.total("means[{i}] + scales[{i}] + loadings[{i}]") + col("std_dev")
    ).isNull()
    is_incomplete = has_nulls | (col("pc") > col("components"))
    model_lookup = Lookup(
        model, CURVE_KEY, broken=F.min(when(is_incomplete, col("curve_id")))
    )
    if (curve_id := model_lookup.metrics["broken"]) is not None:
        raise IncompleteModelError(
            f"the model in {results.folder} lacks a tenor or component of curve {curve_id!r}"
        )
    return model_lookup


def read_curves(results: ResultStore, grid: TenorGrid) -> DataFrame:
    """Read the saved clean curves as one row per curve and date, partitioned by curve."""
    return (
        spread(results.read("clean_curves"), "curve_id")
        .groupBy("curve_id", "obs_date")
        .agg(
            grid.pack("yield_pct").alias("yields"), grid.pack("filled").alias("filled")
        )
    )


def get_latest_curves(clean_df: DataFrame, grid: TenorGrid) -> DataFrame:
    """Return each curve on its latest date. Clean curves are complete, so all tenors share it."""
    tenor_date_sql = "if(tenor = '{tenor}', obs_date, NULL)"
    return clean_df.groupBy("curve_id").agg(
        F.max("obs_date").alias("base_date"),
        grid.array(f"max_by(yield_pct, {tenor_date_sql})").alias("yields"),
        grid.array(f"max_by(filled, {tenor_date_sql})").alias("filled"),
    )


def read_base_dates(results: ResultStore, grid: TenorGrid) -> DataFrame:
    """Read each curve's ``base_date``. All tenors share it, so filter to one to avoid a shuffle."""
    first_tenor_df = results.read("base_curves").where(col("tenor") == grid.labels[0])
    return first_tenor_df.selectExpr("curve_id", "obs_date AS base_date")


def read_base_curves(results: ResultStore, grid: TenorGrid) -> DataFrame:
    """Read the saved base curves as one row per curve."""
    return (
        results.read("base_curves")
        .groupBy("curve_id", col("obs_date").alias("base_date"))
        .agg(grid.pack("yield_pct").alias("yields"))
    )


def read_shifts(results: ResultStore, grid: TenorGrid) -> DataFrame:
    """Read the saved scenario shifts as one row per curve and scenario, partitioned by curve."""
    return (
        results.read("scenario_shifts")
        .repartition("curve_id")
        .groupBy("curve_id", "pc", "shock_ord", "shock_type")
        .agg(grid.pack("shift_bps").alias("shift_bps"))
    )
