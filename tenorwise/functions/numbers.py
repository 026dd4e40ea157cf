"""Numeric expressions and aggregates shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def is_finite(column: str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return expr(f"coalesce(abs({column}) < double('Infinity'), false)")


def round_half_even(column: str, decimals: int = 0) -> Column:
    """Round the column half to even for display, normalizing negative zero to zero."""
    return expr(f"rint({column} * 1e{decimals}) / 1e{decimals} + 0D").alias(column)


def sorted_percentile(sorted_array: str, quantile: float) -> Column:
    """Return the exact percentile of a non-empty ascending array, using linear interpolation."""
    index = f"({quantile}D * (size({sorted_array}) - 1))"
    lower, upper = (
        f"{sorted_array}[int({round_fn}({index}))]" for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({index} - floor({index})) * ({upper} - {lower})")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def collect_sorted_list(column: str, *order_by: str) -> Column:
    """Collect ``column`` into a list sorted by ``order_by``. Use on bounded groups only."""
    return expr(
        f"sort_array(collect_list(struct({', '.join(order_by)}, {column}))).{column}"
    )
