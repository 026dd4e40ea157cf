"""Test the FM-index and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorwise.llm import ngram_counts
from tenorwise.llm.collocations import mine_collocations
from tenorwise.llm.fm_index import SEPARATOR_ID, FmIndex
from tenorwise.llm.ngram_counts import NgramIndex
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def get_ngrams(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_collocations(rows: list[tuple], min_count: int) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for _, text, _, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            counts_by_lang["und" if lang is None else lang].update(
                ngram for length in (1, 2, 3, 4) for ngram in get_ngrams(words, length)
            )
    ranked = []
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for ngram, count in counts.items() if len(ngram) == 1)
        candidates = [
            ngram for ngram in counts if len(ngram) > 1 and counts[ngram] >= min_count
        ]
        subsumed = {
            subphrase
            for ngram in candidates
            for length in range(2, len(ngram))
            for subphrase in get_ngrams(ngram, length)
            if 100 * counts[ngram] >= 80 * counts[subphrase]
        }
        scored = []
        for ngram in set(candidates) - subsumed:
            splits = [
                (k, counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            score, _, left, right = min(
                (2_000_000 * counts[ngram] // sum(split[1:]), *split)
                for split in splits
            )
            scored.append((-score, -counts[ngram], b" ".join(ngram), left, right))
        ranked += [
            (lang, rank, phrase.decode(), -neg_count, left, right, n_words, -neg_score)
            for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
                sorted(scored), 1
            )
        ]
    return sorted(ranked)


def collect_collocations(corpus, **options) -> list[tuple]:
    return sorted(row[:8] for row in mine_collocations(corpus, **options).collect())


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.integers(0, 3), max_size=60), st.lists(st.booleans(), max_size=6))
def test_bidirectional_extension_finds_all_ngrams_and_counts(token_ids, directions):
    index = FmIndex.of(
        np.array([*token_ids, SEPARATOR_ID], np.int32), depth=len(directions) + 1
    )
    phrases = index.single_words()
    for is_left in directions:
        phrases = index.extend_left(phrases) if is_left else index.extend_right(phrases)
    expected = Counter(
        ngram
        for ngram in get_ngrams(token_ids, len(directions) + 1)
        if SEPARATOR_ID not in ngram
    )
    assert sorted(zip(map(tuple, phrases.words), phrases.counts)) == sorted(
        expected.items()
    )


def test_single_phrase_extends_left_and_right():
    index = FmIndex.of(
        np.array(
            [
                3,
                1,
                2,
                4,
                SEPARATOR_ID,
                3,
                1,
                2,
                SEPARATOR_ID,
                1,
                2,
                4,
                1,
                1,
                SEPARATOR_ID,
            ]
        ),
        3,
    )
    bigrams = index.extend_right(index.single_words())
    selected = bigrams.where((bigrams.words == [1, 2]).all(axis=1))
    left = index.extend_left(selected)
    right = index.extend_right(selected)
    assert (left.words.tolist(), left.counts.tolist()) == ([[3, 1, 2]], [2])
    assert (right.words.tolist(), right.counts.tolist()) == ([[1, 2, 4]], [2])


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *"abcdeÄä🙂￮",
        "B",
        "new york",
        "New York City",
        "x\x00y",
        "\xa0",
        "p q r s t",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", "?!"]
    text_parts = (
        [rng.choice(fragments) + rng.choice(separators) for _ in range(n)]
        for n in range(200)
    )
    texts = map("".join, text_parts)
    rows = [
        (n, text, None, rng.choice(["en", "", "und", None]))
        for n, text in enumerate(texts)
    ]
    rows += [(None, None, None, "en"), (1, "", None, "fr"), (2, "...", None, "fr")]
    rows += [(3, "la " * 2_000_000, None, "it"), (4, generate_text(0, 9), None, "it")]
    return rows + [rows[50]] * 9


def test_edge_case_rows_match_brute_force_across_shards(
    spark_without_broadcast, odd_rows, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "BUCKET_WORDS", 200_000)
    docs = documents(spark_without_broadcast, odd_rows).repartition(7)
    conflicting_df = with_conflicting_columns(docs, "phrase", "a", "n", "rank", "depth")
    expected = brute_force_collocations(odd_rows, 4)
    assert (
        collect_collocations(conflicting_df, min_count=4) == expected
        and len(expected) > 300
    )


def test_persisted_index_with_saturated_filter_returns_same_top_phrases(
    spark, odd_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(ngram_counts, "MAX_FILTER_BYTES", 8)
    NgramIndex.build(documents(spark, odd_rows[:200]), folder=str(tmp_path / "index"))
    index = NgramIndex.open(spark, str(tmp_path / "index"))
    expected = [
        row for row in brute_force_collocations(odd_rows[:200], 2) if row[1] <= 50
    ]
    assert collect_collocations(index, min_count=2, top=50) == expected
    with pytest.raises(ValueError, match="phrases of 5 words"):
        index.frequent_phrases(2, longest=5)


def test_subphrase_is_subsumed_at_exactly_80_percent(spark):
    text = "a b c. " * 4 + "a b. " + "x y z. " * 4 + "x y. " * 2
    actual = (
        mine_collocations(documents(spark, [(1, text)]), min_count=4)
        .orderBy("rank")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        ("x y", 6, 6, 6, 30, 1_000_000, 0, 1),
        ("a b c", 4, 5, 4, 30, 888_888, 0, 0),
        ("x y z", 4, 6, 4, 30, 800_000, 0, 0),
    ]


def test_scores_stay_exact_when_products_exceed_64_bits(spark, monkeypatch):
    phrase_count = 3 * 10**18
    left_count = 9 * 10**18
    right_count = 3 * 10**18 + 1
    counts = [
        ("en", "p q", phrase_count),
        ("en", "p", left_count),
        ("en", "q", right_count),
    ]
    counts_df = spark.createDataFrame(counts, "lang string, phrase string, count long")
    monkeypatch.setattr(NgramIndex, "frequent_phrases", lambda *_: counts_df)
    actual = collect_collocations(documents(spark, [(1, "p q", None, "en")]))
    assert actual == [
        ("en", 1, "p q", phrase_count, left_count, right_count, 2, 499_999)
    ]


def test_empty_corpus_has_no_phrases(spark):
    assert collect_collocations(documents(spark, [])) == []
