"""Strict parsers for raw quote strings. Invalid input parses to null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

# Placeholders that sources use for a missing observation.
MISSING_MARKERS = ("", ".", "NA", "NaN")

DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def parse_yield(text: Column) -> Column:
    """Parse a plain decimal string to a finite double, normalizing negative zero to zero."""
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double") + 0.0)
    return when(F.abs(number) < math.inf, number)


def classify_quote(text: Column, parsed: Column) -> Column:
    """Return ``quoted`` for a number, ``missing`` for a known marker or null, else ``junk``."""
    return (
        when(parsed.isNotNull(), "quoted")
        .when(text.isNull() | trim(text).isin(*MISSING_MARKERS), "missing")
        .otherwise("junk")
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string to a date; null unless it is a valid calendar date."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
