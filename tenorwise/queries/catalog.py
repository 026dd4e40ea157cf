"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenorwise.queries import (
    curves,
    factors,
    quotes,
    risk,
    runs,
    streams,
    stress,
    trades,
    valuation,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        quotes,
        curves,
        factors,
        valuation,
        stress,
        risk,
        trades,
        runs,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
