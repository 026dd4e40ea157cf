"""Folders of downloaded yield files: one CSV per series, with a header and date,value lines."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, sha2, when
from pyspark.sql.streaming import DataStreamReader

from tenorwise.grid import STANDARD_GRID
from tenorwise.plans.sizing import get_parallelism
from tenorwise.sources.folders import exists, make_folder
from tenorwise.sources.schemas import INPUT_SCHEMAS

# The public series codes of US Treasury constant-maturity yields, by tenor.
TREASURY_SERIES = {
    "1M": "DGS1MO",
    "3M": "DGS3MO",
    "6M": "DGS6MO",
    "1Y": "DGS1",
    "2Y": "DGS2",
    "5Y": "DGS5",
    "10Y": "DGS10",
    "20Y": "DGS20",
    "30Y": "DGS30",
}

BATCH_BYTES_PER_TASK = 128 << 20

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

PORTABLE_NAME = r"\A[A-Za-z0-9][A-Za-z0-9 ._()+-]{0,199}\.csv\z"


def treasury_manifest(spark: SparkSession, curve_id: str = "treasury") -> DataFrame:
    """Build a manifest for the nine Treasury series, each downloaded as ``<series code>.csv``."""
    rows = [
        (TREASURY_SERIES[tenor], curve_id, tenor, f"{TREASURY_SERIES[tenor]}.csv")
        for tenor in STANDARD_GRID.labels
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["series_manifest"])


def sanitize_file_name(file_name: Column) -> Column:
    """Return the name, or its hash if it risks path traversal or special handling by Spark."""
    return when(file_name.rlike(PORTABLE_NAME), file_name).otherwise(
        sha2(file_name, 256)
    )


def write_csv_files(archive_df: DataFrame, folder: str) -> None:
    """Write each ``csv_text`` to ``folder`` under its ``file_name``, from the executors.

    Empty text is written as one blank line, because Spark skips zero-byte files.
    """
    uri = make_folder(archive_df.sparkSession, folder).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"]):
                # Use a temp file so the write is atomic, even if this task fails or runs twice.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df = archive_df.select(
        sanitize_file_name(col("file_name")).alias("name"),
        expr(r"coalesce(nullif(csv_text, ''), '\n') AS text"),
    )
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "overwrite"
    ).save()


def _read_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read whole files, as Spark's CSV reader would skip a blank header and drop the next line."""
    return (
        reader.schema("value string")
        .text(folder, wholetext=True)
        .selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "value AS csv_text",
        )
    )


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` if the download folder does not exist."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"the download folder {folder} does not exist")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in ``folder``, with its ``file_name`` and ``csv_text``."""
    require_folder(spark, folder)
    return _read_whole_files(spark.read, folder)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in size-limited micro-batches.

    ``maxFileAge`` is raised because Spark skips files with an old modification time by default.
    """
    batch_bytes = BATCH_BYTES_PER_TASK * get_parallelism(spark)
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


@contextmanager
def bulk_listing(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to one wave of tasks per micro-batch for streams run inside the block.

    By default Spark launches one task per file, which costs more than reading a small file. An
    explicit session setting is left unchanged.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(LISTING_TASKS_SETTING, get_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files that land in ``folder``, with the same schema as :func:`read_files`."""
    require_folder(spark, folder)
    return _read_whole_files(create_stream_reader(spark), folder)
