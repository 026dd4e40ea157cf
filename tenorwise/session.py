"""SparkSession factory with the recommended configuration for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; they only improve performance and timestamp readability.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "tenorwise", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``config``."""
    settings = {**RECOMMENDED_CONFIG, **(config or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()
