"""Tests for the corpus pipeline, using a small corpus with one injected case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_language_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdef", "bb": "ghijkl"}
ITEM = generate_language_text(ALPHABETS["aa"], -1, 20)


def write_inputs(spark, folder, rows):
    docs = with_conflicting_columns(documents(spark, rows), "size")
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    langs = list(ALPHABETS) * 45
    clean_rows = [
        (n, generate_language_text(ALPHABETS[lang], n), "xyz"[n % 3], lang)
        for n, lang in enumerate(langs)
    ]
    clean_rows += [(None, generate_language_text(ALPHABETS["bb"], -2), "z", None)]
    # The last source is upsampled, so only a filter can remove its documents.
    contaminated_text = f"{generate_language_text(ALPHABETS['aa'], -3)} {ITEM}"
    bad_texts = [
        None,
        "",
        "12345",
        clean_rows[0][1],
        f"{clean_rows[1][1]} ghi",
        contaminated_text,
    ]
    rows = [
        *clean_rows,
        clean_rows[2],
        *((100 + n, text, "z", "aa") for n, text in enumerate(bad_texts)),
    ]

    actual = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, rows)).collect()
    row_counts = Counter(row[:4] for row in actual)
    assert (
        {row for row in clean_rows if row[2] == "z"}
        <= set(row_counts)
        <= set(clean_rows)
    )
    assert max(row_counts.values()) == 2 and preserves_conflicting_columns(actual)
    assert Counter(row.source for row in actual) == {"x": 15, "y": 30, "z": 46}
    assert len({(row.shard, row.slot) for row in actual}) == len(actual)
    assert set(Counter(row.shard for row in actual).values()) == {5, 6}


def test_empty_corpus(spark, tmp_path):
    shards = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, []))
    assert shards.columns[-2:] == ["shard", "slot"] and shards.count() == 0


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", {4, 5, 6}),
        ("near_dedup", {1, 2, 4, 6}),
        ("decontamination", {1, 2, 3, 4, 5}),
        ("mixing", {1, 2, 3, 4, 5, 6}),
        ("sharding", {1, 2, 3, 4, 5, 6}),
    ],
)
def test_each_stage_handles_null_empty_and_very_long_texts(spark, tmp_path, name, kept):
    long_text = f"{generate_language_text(ALPHABETS['aa'], 0, 60_000)} {ITEM}"
    texts = [None, "", "", long_text, f"{long_text} abc", ITEM]
    folder = write_inputs(
        spark, tmp_path, [(n, t, None, "aa") for n, t in enumerate(texts, 1)]
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, folder).collect()
    assert {row.doc_id for row in actual} == kept and preserves_conflicting_columns(
        actual
    )
    assert all(row.text == texts[row.doc_id - 1] for row in actual)
