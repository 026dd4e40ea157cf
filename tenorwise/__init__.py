"""Interest-rate risk on Spark: yield curves, factor scenarios, valuation and stress testing."""

import sys

from pyspark import cloudpickle

from tenorwise.grid import STANDARD_GRID, TenorGrid
from tenorwise.market import Market
from tenorwise.settings import Settings
from tenorwise.sources.tables import Tables

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["STANDARD_GRID", "Market", "Settings", "Tables", "TenorGrid"]
