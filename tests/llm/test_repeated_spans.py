"""Tests for repeated span removal, using a brute-force index of all windows as the reference."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from tenorwise.llm.repeated_spans import (
    DifferenceCover,
    _emit_anchors,
    _emit_candidate_windows,
    remove_repeated_spans,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def split(text):
    return tuple(re.findall("[^ \t-\r]+", text or ""))


def brute_force_span_removal(rows, window):
    def extract_ngrams(text):
        words = split(text)
        return [
            words[start : start + window] for start in range(len(words) - window + 1)
        ]

    rows_by_id_desc = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    min_id_by_ngram = {
        ngram: doc_id
        for doc_id, text in rows_by_id_desc
        for ngram in extract_ngrams(text)
    }
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else extract_ngrams(text)
        starts = [
            start
            for start, ngram in enumerate(ngrams)
            if min_id_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(split(text)) if i not in removed_indices
        )
        yield doc_id, len(split(text)), len(removed_indices), remaining_words


def check_span_removal(docs, rows, window=13, cover=DifferenceCover()):
    actual = remove_repeated_spans(docs, window, cover).collect()
    summary = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in actual
    ]
    assert Counter(summary) == Counter(brute_force_span_removal(rows, window))
    return actual


@pytest.mark.parametrize(
    "window, cover",
    [(13, DifferenceCover()), (50, DifferenceCover(31, (0, 1, 3, 8, 12, 18)))],
)
def test_detects_repeated_window_at_every_alignment(spark, window, cover):
    rows = []
    for alignment in range(cover.period**2):
        for length in (window, window - 1):
            passage = generate_text(f"{alignment} {length}", length)
            for prefix_length in divmod(alignment, cover.period):
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(len(rows), prefix_length)} {passage} end{len(rows)}",
                    )
                )
    actual = check_span_removal(
        documents(spark, rows).repartition(4), rows, window, cover
    )
    assert sum(row.n_removed for row in actual) == window * cover.period**2


def test_removes_overlapping_repeats_with_small_vocabulary(spark_without_broadcast):
    rows = [
        (seed - 20, generate_text(seed, seed * 3, vocabulary=2)) for seed in range(60)
    ]
    check_span_removal(documents(spark_without_broadcast, rows).repartition(5), rows)


@pytest.fixture
def spark_with_tiny_pieces(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "1")
    yield spark
    spark.conf.set(conf_key, original_value)


def test_removes_repeats_across_arrow_batches(spark_with_tiny_pieces):
    shared_passage = generate_text("everywhere", 15)
    rows = [
        (
            i // 2,
            f"{generate_text(i, i % 9)} {shared_passage} x{i} {generate_text(-(i % 40), 13)}",
        )
        for i in reversed(range(90))
    ]
    check_span_removal(documents(spark_with_tiny_pieces, rows).repartition(3), rows)


@pytest.mark.parametrize(
    "step, most", [(_emit_anchors, 2), (_emit_candidate_windows, 1)]
)
def test_task_limits_rows_emitted_per_digest_across_batches(step, most):
    mark_type = pa.struct([("block", pa.int32()), ("bits", pa.int64())])
    shared_columns = {
        "text": [generate_text("all", 40)],
        "marks": pa.array([[(0, 2**30 - 1)]], pa.list_(mark_type)),
    }
    batches = (
        pa.record_batch(shared_columns | {"key_id": [n], "key_hash": [n]})
        for n in range(200)
    )
    actual = pa.Table.from_batches(step(batches, 13, DifferenceCover())).to_pylist()
    digest_counts = Counter(
        row["digest"] for row in actual if row["digest"] != row["key_hash"]
    )
    assert set(digest_counts.values()) == {most}
    assert all(row["settled"] == (row["key_id"] > 0) for row in actual)


def test_edge_case_rows(spark):
    passage = generate_text(1, 13)
    other_passage = generate_text(2, 13)
    rows = [
        (None, other_passage),
        *[(1, f"{passage} {passage}")] * 2,
        (1, f"also {passage}"),
        (2, f" é a\n\n{passage}\tb  {other_passage}\n"),
        (3, None),
        (4, ""),
        (5, f"{generate_text(3, 100_000)} {passage}"),
        (None, passage),
    ]
    actual = check_span_removal(
        with_conflicting_columns(documents(spark, rows), "n_words"), rows
    )
    by_id = {row.doc_id: row for row in actual}
    assert (by_id[2].text, by_id[2].removed_spans) == (
        f" é a\n\nb  {other_passage}\n",
        [(1, 14)],
    )
    assert by_id[3].text is None and preserves_conflicting_columns(actual)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_tables_without_windows(spark, rows):
    check_span_removal(documents(spark, rows), rows)


def test_residues_must_cover_all_differences():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
