"""Reliable checkpoints: intermediate results that are computed once and survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_recorded_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "recorded_checkpoints", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tenorwise-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (recorded_paths := _recorded_checkpoints.get()) is not None:
        recorded_paths.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


@contextmanager
def recorded_checkpoints() -> Iterator[list[str]]:
    """Yield a list that collects the path of every checkpoint created inside the block."""
    token = _recorded_checkpoints.set([])
    try:
        yield _recorded_checkpoints.get()
    finally:
        _recorded_checkpoints.reset(token)


def checkpoint_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate aggregate ``metrics`` over them in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *aliased_metrics)), observation.get
