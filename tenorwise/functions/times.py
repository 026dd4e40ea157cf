"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, timestamp_micros

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_period_index(ts_col: str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``ts_col``, from the Unix epoch."""
    return expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {period_micros})) div {period_micros}"
    )


def to_utc_date(ts_col: str) -> Column:
    """Return the UTC date of the timestamp column ``ts_col``."""
    return date_from_unix_date(epoch_period_index(ts_col, MICROS_PER_DAY).cast("int"))


def truncate_to_utc_hour(ts_col: str) -> Column:
    """Truncate the timestamp column ``ts_col`` to the start of its UTC hour."""
    return timestamp_micros(
        epoch_period_index(ts_col, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def to_utc_midnight(day: date) -> Column:
    """Return the timestamp at which ``day`` starts in UTC."""
    return timestamp_micros(lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))


def min_epoch_day(column: str) -> Column:
    """Aggregate ``column`` to its earliest date, as an epoch day for :func:`is_on_or_after_day`."""
    return expr(f"min(unix_date({column}))")


def is_on_or_after_day(column: str, epoch_day: int | None) -> Column:
    """Return a predicate for dates on or after ``epoch_day``, allowing Parquet row group pruning."""
    return col(column) >= date_from_unix_date(lit(epoch_day).cast("int"))
