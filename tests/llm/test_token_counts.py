"""Tests comparing token counts with full-text encoding, and histograms with direct aggregation."""

import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tenorwise.llm.token_counts import LengthHistogram, with_token_counts
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

TEXTS = ["", "It's  2 o'clock,\n\n  émigré 中文 🙂 ", "a <|endoftext|> b"]
TEXTS += [generate_text(1, 20_000), "x" * 9999]


def get_vocabulary_path(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def counts(spark, filename):
    docs = documents(spark, [*enumerate(TEXTS), (None, None), (None, None)])
    actual = with_token_counts(
        with_conflicting_columns(docs, "n_tokens"), get_vocabulary_path(filename)
    ).collect()
    assert preserves_conflicting_columns(actual) and [
        row.n_tokens for row in actual[-2:]
    ] == [0, 0]
    return [row.n_tokens for row in actual[:-2]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_byte_level_bpe_token_counts(spark, name):
    tokenizer = tokenizers.Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    assert counts(spark, name) == [len(tokenizer.encode(text).ids) for text in TEXTS]


def test_sentencepiece_token_counts(spark):
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )
    assert counts(spark, "piece_bpe_32k.model") == [
        len(model.encode(text)) for text in TEXTS
    ]


def test_counts_tokens_in_very_long_whitespace_run(spark):
    docs = documents(spark, [(1, " " * 1_100_000 + "a")])
    assert with_token_counts(docs).first().n_tokens == 1_100_000


def test_histogram_statistics_match_direct_aggregation(spark_without_broadcast):
    lengths_by_source = {
        "a": np.random.default_rng(0).integers(0, 50, 100) ** 2,
        None: np.array([0, 7, 7]),
    }
    rows = [
        (source, int(length))
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    counts_df = spark_without_broadcast.createDataFrame(
        rows, "source string, n_tokens long"
    )
    histogram = LengthHistogram.of(with_conflicting_columns(counts_df), by=["source"])

    actual = histogram.rows.collect()
    assert len(actual) == len(set(rows))
    for row in actual:
        lengths = lengths_by_source[row.source]
        assert row.truncated_tokens == np.minimum(lengths, row.n_tokens).sum()
        assert row.quantile == (lengths <= row.n_tokens).mean()
    assert set(histogram.totals().collect()) == {
        (s, len(n), n.sum()) for s, n in lengths_by_source.items()
    }
    assert set(histogram.quantiles([0, 0.07, 0.5, 1]).collect()) == {
        (
            source,
            percent / 100,
            np.sort(lengths)[max(-(-percent * len(lengths) // 100), 1) - 1],
        )
        for source, lengths in lengths_by_source.items()
        for percent in (0, 7, 50, 100)
    }
    assert set(histogram.truncated([0, 7, 1000, 9999]).collect()) == {
        (
            source,
            n,
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
            (lengths > n).sum(),
        )
        for source, lengths in lengths_by_source.items()
        for n in (0, 7, 1000, 9999)
    }


def test_empty_table(spark):
    assert (
        LengthHistogram.of(with_token_counts(documents(spark, []))).rows.collect() == []
    )
