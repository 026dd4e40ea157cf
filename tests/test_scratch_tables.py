"""Tests for the on-disk size of intermediate tables."""

from pathlib import Path
from urllib.parse import unquote, urlparse

from tenorwise.sources.folders import materialize_to_parquet
from tests.support import collect_sorted_rows


def test_file_names_and_line_numbers_are_stored_compactly(spark):
    lines = spark.range(100_000, numPartitions=1).selectExpr(
        "string(id div 1000) AS file_name", "int(id % 1000) AS line_no"
    )
    materialized = materialize_to_parquet(lines)
    (file,) = (Path(unquote(urlparse(uri).path)) for uri in materialized.inputFiles())
    assert collect_sorted_rows(materialized) == collect_sorted_rows(lines)
    assert file.stat().st_size < 6000
