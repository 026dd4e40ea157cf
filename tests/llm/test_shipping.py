"""Tests for shared operator utilities: code serialization for executors and staged writes."""

import subprocess
import sys

from pyspark import cloudpickle

from tenorwise.llm import frames
from tenorwise.llm.frames import SHUFFLE_CLEANUP_CONF, materialize
from tenorwise.llm.html_blocks import parse_page
from tenorwise.llm.ngram_buckets import hash_ngrams
from tenorwise.llm.shipping import BoundedCache


def test_bounded_cache_respects_max_size():
    squares = BoundedCache(lambda x: x * x, 3)
    assert [squares[x] for x in range(6)] == [0, 1, 4, 9, 16, 25] and len(squares) <= 3


def test_pickled_tasks_run_without_package_installed():
    def task() -> bool:
        return "text" in parse_page("<p>text").words and bool(
            list(hash_ngrams([b"a b"], 2, 9))
        )

    block_import_code = "import pickle, sys; sys.modules['tenorwise'] = None"
    worker_script = f"{block_import_code}; assert pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", worker_script], input=cloudpickle.dumps(task), check=True
    )


def test_overlapping_writes_restore_session_config(spark):
    session = spark.newSession()
    first = frames._shuffle_cleanup_enabled(session)
    second = frames._shuffle_cleanup_enabled(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_CONF, None) is None

    session.conf.set(SHUFFLE_CLEANUP_CONF, "false")
    materialize(session.range(1))
    assert session.conf.get(SHUFFLE_CLEANUP_CONF, None) == "false"
