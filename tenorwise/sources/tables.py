"""The raw input tables, read from a folder of Parquet files."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tenorwise.grid import TenorGrid
from tenorwise.plans.sizing import repartition_small_scan
from tenorwise.sources.folders import create_scratch_folder
from tenorwise.sources.quote_files import write_csv_files
from tenorwise.sources.schemas import INPUT_SCHEMAS


class Tables:
    """Input tables in ``folder``, stored as ``<name>.parquet`` and read with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read the input table ``name`` without repartitioning."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def grid(self) -> TenorGrid:
        return TenorGrid.from_table(self.read("tenors"))

    @cached_property
    def manifest(self) -> DataFrame:
        return self.read("series_manifest")

    @cached_property
    def feed(self) -> DataFrame:
        return repartition_small_scan(
            self.read("yield_quotes"), "obs_date", "series_id"
        )

    @cached_property
    def files(self) -> DataFrame:
        return repartition_small_scan(self.read("quote_files"), "file_name")

    @cached_property
    def download_folder(self) -> str:
        """A scratch folder containing the ``quote_files`` archive extracted as CSV files."""
        folder = create_scratch_folder(self.spark)
        write_csv_files(self.files, folder)
        return folder

    @cached_property
    def positions(self) -> DataFrame:
        return repartition_small_scan(self.read("positions"), "position_id")

    @cached_property
    def trades(self) -> DataFrame:
        return repartition_small_scan(self.read("bond_trades"), "trade_id")
