"""Storage for a job's result tables."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tenorwise.sources.folders import is_complete, create_scratch_folder
from tenorwise.sources.keyed_table import KeyedTable, PartitionSpec
from tenorwise.sources.schemas import (
    COMPRESSION,
    LARGE_PAGE_OPTIONS,
    LAYOUTS,
    PLAIN_ENCODED_COLUMNS,
    RESULT_SCHEMAS,
    column_names,
)


class MissingResultError(FileNotFoundError):
    """Raised when a required table is missing or only partially written."""


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


class ResultStore:
    """A store of Parquet tables with explicit schemas, one subfolder per table.

    ``folder`` defaults to a scratch folder that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` was fully written."""
        return is_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``, including any derived columns."""
        if not self.has(name):
            raise MissingResultError(
                f"the table {name} is absent or unfinished in {self.folder}"
            )
        stored_schema, derived_exprs = LAYOUTS[name]
        df = self.spark.read.schema(stored_schema).parquet(self.path(name))
        if derived_exprs:
            return df.selectExpr("*", *derived_exprs).select(
                *column_names(RESULT_SCHEMAS[name])
            )
        return df

    def write(self, **tables: DataFrame) -> None:
        """Overwrite each named table with the given DataFrame, writing only the stored columns."""
        run_concurrently(
            self.spark, *(partial(self._write, *table) for table in tables.items())
        )

    def keyed(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        partitioning: PartitionSpec | None = None,
        **options: object,
    ) -> KeyedTable:
        """Open the table ``name`` as a :class:`KeyedTable`, for upserts instead of overwrites."""
        folder = self.path(name)
        return KeyedTable(
            self.spark, folder, schema, key, version, partitioning, **options
        )

    def _write(self, name: str, df: DataFrame) -> None:
        stored_df = df.select(*column_names(LAYOUTS[name].stored))
        encoding_options = {
            f"parquet.enable.dictionary#{col}": False
            for col in PLAIN_ENCODED_COLUMNS.get(name, ())
        }
        writer = stored_df.write.options(**LARGE_PAGE_OPTIONS, **encoding_options)
        writer.parquet(self.path(name), mode="overwrite", compression=COMPRESSION)
