"""Base class for streaming jobs that start, stop and resume with exactly-once semantics."""

from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorwise.sources.folders import scratch_scope
from tenorwise.sources.results import ResultStore


class StreamingJob(ABC):
    """A job that merges each micro-batch into keyed tables under ``results``.

    Every table's commit number is derived from the batch ID. If Spark replays a batch after a
    restart, tables that committed it skip it and the rest apply it, giving exactly-once results.

    Attributes:
        feeds: the names of the inputs that the job reads as streams. Multiple feeds are unioned
            into one batch, with nulls in the columns that a row's feed does not have.
    """

    feeds: tuple[str, ...] = ("yield_quotes",)

    def __init__(self, results: ResultStore):
        self.results = results

    @abstractmethod
    def merge(self, batch_df: DataFrame, commit: int) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current stored result."""

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume with one stream per feed. ``trigger`` defaults to ``availableNow``."""
        stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return (
            stream.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self.results.path("stream_progress"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.results.spark):
            # Commit 0 is reserved for a table's initial state.
            self.merge(batch_df, batch_id + 1)
