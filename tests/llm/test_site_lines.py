"""Tests for per-site boilerplate line removal."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tenorwise.llm.site_lines import drop_boilerplate_lines, extract_host
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def test_extracts_host_from_url(spark):
    urls = [
        "https://me@News.Example.org:80/a?b",
        "//x.example#y",
        "http://[::1]/",
        "/page",
        None,
    ]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    actual = [host for (host,) in urls_df.select(extract_host(col("url"))).collect()]
    assert actual == ["news.example.org", "x.example", "[::1]", None, None]


def test_drops_line_only_on_sites_where_it_exceeds_max_ratio(spark_without_broadcast):
    # The line appears on four pages per site, putting the sites above, at and below max_ratio.
    site_sizes = {"small": 5, "even": 8, "large": 20}
    rows = [
        (n, f"own {n}" + "\n\n  Menu\r\nMenu" * (n < 4), site)
        for site, size in site_sizes.items()
        for n in range(size)
    ]
    docs = documents(spark_without_broadcast, rows)
    actual = drop_boilerplate_lines(docs, col("source"), max_ratio=0.5).collect()
    changed = {
        (row.source, row.text, *row.dropped_lines) for row in actual if row.n_dropped
    }
    assert changed == {("small", f"own {n}\n", 2, 3) for n in range(4)}
    assert {row[:3] for row in actual if not row.n_dropped} == set(rows[4:])


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}\nfooter" for n in range(50_000))
    rows = [
        *[(1, "footer", "a")] * 2,
        (None, long_text, "a"),
        (2, None, "a"),
        (3, "", "a"),
        *[(4, "footer", None)] * 3,
        *[(5, "twice\ntwice", "b")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_lines")
    actual = drop_boilerplate_lines(docs, col("source")).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert {(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual} == {
        (1, "", 1, 1),
        (None, long_text.replace("\nfooter", ""), 100_000, 50_000),
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, "footer", 1, 0),
        (5, "twice\ntwice", 2, 0),
    }


def test_empty_table(spark):
    assert drop_boilerplate_lines(documents(spark, []), col("source")).collect() == []


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_random_sites_match_reference_implementation(request, session):
    rng = random.Random(0)

    def generate_line() -> str:
        return (
            rng.choice(["", " ", "\t"])
            + "x" * int(rng.expovariate(0.05))
            + rng.choice(" \r")
        )

    lengths = [rng.randrange(8) for _ in range(300)] + [50_000]
    rows = [
        (
            n % 280,
            "\n".join(generate_line() for _ in range(length)),
            rng.choice(["a", "a", "b", None]),
        )
        for n, length in enumerate(lengths)
    ]
    page_counts = Counter(host for *_, host in rows)
    doc_frequencies = Counter(
        (host, line) for _, text, host in rows for line in set(text.split())
    )

    def should_keep(host: str | None, line: str) -> bool:
        count = doc_frequencies[host, line.strip()]
        return host is None or count < 3 or count / page_counts[host] <= 0.05

    expected = [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(host, line)),
            host,
        )
        for doc_id, text, host in rows
    ]
    docs = documents(request.getfixturevalue(session), rows)
    actual = drop_boilerplate_lines(docs, col("source"), max_ratio=0.05).collect()
    assert Counter(row[:3] for row in actual) == Counter(expected) != Counter(rows)
