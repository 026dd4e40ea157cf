"""Shared pytest fixtures for Spark sessions and input tables."""

import os
from pathlib import Path

import pytest

from tenorwise.session import build_session
from tenorwise.sources.keyed_table import BUCKETS_CONFIG_KEY
from tenorwise.sources.quote_files import TREASURY_SERIES
from tenorwise.sources.results import ResultStore
from tests.awkward_tables import write_edge_case_tables
from tests.support import Dataset, day, random_panel


@pytest.fixture(scope="session")
def spark():
    """A local session in a time zone with a half-hour offset, to expose UTC assumptions."""
    session = build_session(
        "tenorwise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcast(spark):
    """A session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """The sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark_without_broadcast, tmp_path_factory):
    """A small synthetic edge-case dataset, with broadcasting disabled to exercise large-table joins."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Dataset(spark_without_broadcast, data_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def results(spark, tmp_path):
    """An empty result store."""
    return ResultStore(spark, str(tmp_path / "results"))


@pytest.fixture
def three_buckets(spark):
    """Configure new keyed tables to use multiple hash buckets, as they do on a cluster."""
    spark.conf.set(BUCKETS_CONFIG_KEY, "3")
    yield
    spark.conf.unset(BUCKETS_CONFIG_KEY)


@pytest.fixture
def downloads(tmp_path):
    """A directory of nine Treasury CSV files, each with 40 days of synthetic yields."""
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    for series_id, yields in zip(TREASURY_SERIES.values(), random_panel(40, seed=7).T):
        lines = [
            f"date,{series_id}",
            *(f"{day(index)},{y:.3f}" for index, y in enumerate(yields)),
        ]
        (download_dir / f"{series_id}.csv").write_text("\n".join(lines))
    return download_dir
