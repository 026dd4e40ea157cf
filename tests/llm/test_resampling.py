"""Tests for importance resampling, using a reference that builds and hashes each n-gram."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorwise.llm import queries
from tenorwise.llm.ngram_buckets import MAX_KEY_LENGTH, hash_ngrams
from tenorwise.llm.resampling import (
    WORD_PAYLOADS_COLUMN,
    draw,
    fit_importance,
    scan_words,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    generate_language_text,
    with_conflicting_columns,
)


def split_words(text: bytes) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def buckets_of(text: bytes, ngram_size: int, buckets: int = 10_000) -> list[int]:
    words = split_words(text)
    ngrams = (
        words[start : start + ngram_size]
        for start in range(len(words) - ngram_size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]


def gumbel_noise(doc_id: int | None) -> int:
    hash_key = f"42:{'' if doc_id is None else doc_id}"
    uniform = (int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def brute_force_resample(docs: list[tuple], targets: list[tuple], pct: int) -> Counter:
    def extract_features(text: str | None) -> list[int]:
        return [
            bucket for n in (1, 2, 3) for bucket in buckets_of((text or "").encode(), n)
        ]

    source_counts, target_counts = (
        Counter(b for _, t in rows for b in extract_features(t))
        for rows in (docs, targets)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    rows, eligible = [], []
    for doc_id, text in docs:
        features = extract_features(text)
        ratios = (
            (target_counts[bucket] + 1)
            * source_total
            / ((source_counts[bucket] + 1) * target_total)
            for bucket in features
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        rows.append(
            [doc_id, len(features), weight, weight + gumbel_noise(doc_id), None]
        )
        eligible += rows[-1:] if len(split_words((text or "").encode())) >= 20 else []
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: pct * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def count_score_rows(rows: list) -> Counter:
    return Counter((r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in rows)


FRAGMENTS = st.sampled_from(
    [
        b" ",
        b", ",
        b"E",
        b"W0",
        b"ab",
        b"b",
        b"\x85\xa0",
        b"x" * MAX_KEY_LENGTH,
        b"y" * 1000,
    ]
)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS | st.binary(max_size=3)).map(b"".join), max_size=4))
def test_ngram_hashes_match_crc32_of_joined_words(texts):
    for ngram_size, (row_indices, actual_buckets) in enumerate(
        hash_ngrams(texts, 4, 2**32 - 1), 1
    ):
        buckets_per_text = (buckets_of(text, ngram_size, 2**32 - 1) for text in texts)
        expected = [
            (i, bucket)
            for i, buckets in enumerate(buckets_per_text)
            for bucket in buckets
        ]
        assert list(zip(row_indices, actual_buckets)) == expected


@pytest.mark.parametrize("pct", [5, 100])
def test_edge_case_rows_match_brute_force(spark_without_broadcast, pct):
    rows = [(n, generate_text(n, n % 45, vocabulary=60)) for n in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, "?!"),
        (None, generate_text(1, 30, 9)),
        (303, "ÄÖ Ab_cD " * 12),
    ]
    rows += [(304, generate_text(2, 25, 9))] * 3 + [
        (305, generate_text(3, 100_000)),
        (306, "a " + "z" * 3_000_000),
    ]
    target_rows = [(n, generate_text(-n, 50, vocabulary=9)) for n in range(20)] + [
        (20, None)
    ]
    docs, target = (
        documents(spark_without_broadcast, data) for data in (rows, target_rows)
    )
    docs = with_conflicting_columns(
        docs, "sums", "fit", "falling", "score", "rank"
    ).repartition(3)
    actual = draw(fit_importance(docs, target).weigh(docs), pct).collect()
    assert count_score_rows(actual) == brute_force_resample(
        rows, target_rows, pct
    ) and preserves_conflicting_columns(actual)


def test_handles_empty_source_or_target(spark):
    rows = [(n, generate_text(n, 30)) for n in range(40)]
    empty_df = documents(spark, [])
    docs = documents(spark, rows)
    assert draw(fit_importance(empty_df, docs).weigh(empty_df)).collect() == []
    actual = draw(fit_importance(docs, empty_df).weigh(docs)).collect()
    assert count_score_rows(actual) == brute_force_resample(rows, [], 5)


def test_breaks_score_ties_by_lowest_doc_id(spark):
    tied_rows = [(doc_id, 20, -gumbel_noise(doc_id)) for doc_id in range(100, 0, -1)]
    ranked_df = draw(
        spark.createDataFrame(tied_rows, "doc_id long, n_words long, weight long")
    )
    ranks = dict(ranked_df.dropna().select("doc_id", "rank").collect())
    assert ranks == {n: n for n in range(1, 6)}


def test_samples_rare_documents_similar_to_target(spark):
    docs = documents(
        spark,
        [(n, generate_language_text("xyz" if n % 20 else "ab", n)) for n in range(400)],
    )
    target = documents(
        spark, [(n, generate_language_text("ab", -n)) for n in range(1, 200)]
    )
    sampled_rows = (
        draw(fit_importance(docs, target).weigh(docs))
        .where("rank IS NOT NULL")
        .collect()
    )
    assert sorted(row.doc_id for row in sampled_rows) == list(range(0, 400, 20))


def test_sample_tables_match_brute_force(sample):
    spark, folder = sample.spark, sample.tables.folder
    docs, benchmark_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    expected = brute_force_resample(
        docs.select("doc_id", "text").collect(), benchmark_df.collect(), 5
    )
    assert (
        count_score_rows(queries.benchmark_like_draw(spark, folder).collect())
        == expected
    )


def test_prescanned_words_and_raw_text_produce_same_model_and_weights(spark):
    texts = [
        None,
        "",
        "?!",
        "ÄÖ Ab_cD " + "y" * 1000,
        *(generate_text(n, n, 20) for n in range(30)),
    ]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    scanned_df = scan_words(docs)
    target = docs.where("doc_id % 3 = 0")
    model = fit_importance(scanned_df, target)
    assert "text" not in scanned_df.columns
    assert list(model.gains) == list(fit_importance(docs, target).gains)
    actual, expected = (
        model.weigh(df).drop("text", WORD_PAYLOADS_COLUMN) for df in (scanned_df, docs)
    )
    assert sorted(actual.collect()) == sorted(expected.collect())
