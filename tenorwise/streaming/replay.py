"""Replay archived tables through a streaming job to rebuild its state or test it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from tenorwise.plans.sizing import repartition_small_scan
from tenorwise.sources.quote_files import (
    bulk_listing,
    stream_files,
    create_stream_reader,
    write_csv_files,
)
from tenorwise.sources.schemas import INPUT_SCHEMAS
from tenorwise.sources.tables import Tables
from tenorwise.streaming.job import StreamingJob


def read_feed_stream(
    spark: SparkSession, feed_name: str, landing_dir: str
) -> DataFrame:
    """Read a feed from ``landing_dir`` as a stream: CSV for quote files, Parquet otherwise."""
    if feed_name == "quote_files":
        return stream_files(spark, landing_dir)
    return (
        create_stream_reader(spark)
        .schema(INPUT_SCHEMAS[feed_name])
        .parquet(landing_dir)
    )


def write_feed_batch(df: DataFrame, feed_name: str, landing_dir: str) -> None:
    """Write a batch of feed rows to ``landing_dir`` for :func:`read_feed_stream` to read."""
    if feed_name == "quote_files":
        write_csv_files(df, landing_dir)
    else:
        df.write.mode("append").parquet(landing_dir)


def replay(job: StreamingJob, tables: Tables, deliveries: int = 2) -> DataFrame:
    """Run the job over the full archive of its feeds and return its result.

    Rows are hash-partitioned into ``deliveries`` batches, so they arrive in no particular order.
    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    landing_dirs = {
        feed_name: job.results.path(f"landing/{feed_name}") for feed_name in job.feeds
    }
    for delivery in range(deliveries):
        for feed_name, landing_dir in landing_dirs.items():
            archive = tables.read(feed_name)
            id_col = archive.columns[0]
            bucket = pmod(xxhash64(id_col), deliveries)
            write_feed_batch(
                repartition_small_scan(archive, id_col).where(bucket == delivery),
                feed_name,
                landing_dir,
            )
        with bulk_listing(tables.spark):
            streams = (
                read_feed_stream(tables.spark, *feed) for feed in landing_dirs.items()
            )
            job.start(*streams).awaitTermination()
    return job.read()
