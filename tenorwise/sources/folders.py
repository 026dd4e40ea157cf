"""Folder operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tenorwise.plans.lineage import recorded_checkpoints, get_checkpoint_dir
from tenorwise.sources.schemas import COMPRESSION, LARGE_PAGE_OPTIONS

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"([*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the direct subfolders of ``folder`` that have a ``_SUCCESS`` marker."""
    return [marker.split("/")[-2] for marker in glob_paths(spark, folder, "*/_SUCCESS")]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_file_stats(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """List the full path, size and modification time of a file, or of each entry in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return [
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedFolders:
    """Tracks the folders this run wrote under ``root``, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._names: set[str] = set()

    def add(self, *names: str) -> None:
        """Track newly written folders."""
        self._names.update(names)

    def remove_all_but(self, retained_names: Collection[str]) -> None:
        """Delete the tracked folders that are not in ``retained_names``."""
        for name in self._names.difference(retained_names):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self._root}/{name}")
            fs.delete(hadoop_path, True)
        self._names.intersection_update(retained_names)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when its scope or the application ends."""
    folder = f"{_scratch_scope.get() or get_checkpoint_dir(spark)}/tenorwise-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if _scratch_scope.get() is None:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and checkpoints created inside the block."""
    folder = create_scratch_folder(spark)
    token = _scratch_scope.set(folder)
    with recorded_checkpoints() as checkpoints:
        try:
            yield
        finally:
            _scratch_scope.reset(token)
            for temp_path in (folder, *checkpoints):
                fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
                fs.delete(hadoop_path, True)
                fs.cancelDeleteOnExit(hadoop_path)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch Parquet, which reads back faster than a large checkpoint.

    Iterative jobs also need this. A checkpoint inherits Spark's size estimate, and joining
    checkpoints on every iteration multiplies those estimates until planning alone takes minutes.
    """
    folder = create_scratch_folder(df.sparkSession)
    df.write.options(**LARGE_PAGE_OPTIONS).parquet(
        folder, mode="append", compression=COMPRESSION
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)
