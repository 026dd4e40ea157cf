"""Test language identification on held-out texts in synthetic languages."""

import math
import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tenorwise.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    ngram_features,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_language_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdef", "bb": "abcdgh", "cc": "cdefgh", "dd": "abefij"}
ALPHABETS |= {"el": "αβγδ", "zh": "中文字"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(alphabet, seed), "", lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(300 if lang == "aa" else 10)
    ]
    rows += [(None, "abc", "", None), (None, None, "", "xx"), (0, "12 !", "", "yy")]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)), rows_per_language=50
    )


@pytest.mark.parametrize("languages", [4, 5, 8, 9, 40, 64, 65, 300])
def test_codewords_differ_in_at_least_four_bits(languages):
    codewords = build_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= 4
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_model = LanguageModel(
        tuple("abcd"), codewords, np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    assert (
        uniform_model.decode(5 * codewords[2] * (1 - 2 * np.eye(7))).argmax(axis=1) == 2
    ).all()

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = 5.0 * codewords[:1]
    reliability = uniform_model.reliability.copy()
    margins[0, flipped_bits] *= -1
    reliability[0] = np.where(np.isin(np.arange(7), flipped_bits), 0, 1 / 4)
    weighted_model = LanguageModel(
        uniform_model.languages, codewords, uniform_model.weights, reliability
    )
    assert (
        uniform_model.decode(margins).argmax() == 1
        and weighted_model.decode(margins).argmax() == 0
    )


def test_identifies_held_out_texts(spark, model):
    rows = [
        (seed, generate_language_text(alphabet, seed, count=10).upper(), "", lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(1000, 1030)
    ]
    predictions = model.identify(documents(spark, rows)).collect()
    assert model.languages == tuple(ALPHABETS)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert not any(row.ambiguous for row in predictions)


def test_edge_case_rows(spark, model):
    mixed_text = f"{generate_language_text(ALPHABETS['aa'], 0, 20_000)} {generate_language_text(ALPHABETS['el'], 0, 60_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 = 46"),
        (4, "жщю"),
        (None, mixed_text),
        (None, mixed_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    predictions = model.identify(docs).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert predictions[3].lang_pred in ALPHABETS and predictions[4].lang_pred == "el"
    assert [row.ambiguous for row in predictions] == [True] * 4 + [False] * 2
    assert preserves_conflicting_columns(predictions)
    assert model.keep_identified(docs).collect() == docs.collect()[4:]


@pytest.mark.parametrize(
    "labelled, answer", [(0, ("und", 0, True)), (1, ("aa", 1, False))]
)
def test_fewer_than_two_languages(spark, labelled, answer):
    docs = documents(spark, [(1, "abc", "", "aa")])
    model = fit_language_model(docs.limit(labelled))
    assert model.identify(docs).first()[-3:] == answer
    assert model.identify(docs.limit(0)).collect() == []


def test_model_size_stays_bounded_with_200_languages(spark):
    alphabets = [
        "".join(random.Random(n).sample(string.ascii_lowercase, 6)) for n in range(200)
    ]

    def build_docs(*seeds: int):
        rows = [
            (seed, generate_language_text(alphabet, seed, 150), "", alphabet)
            for alphabet in alphabets
            for seed in seeds
        ]
        return documents(spark, rows)

    model = fit_language_model(build_docs(0, 1, 2))
    predictions = model.identify(build_docs(3)).collect()
    assert model.code.shape == (200, 63) and model.weights.nbytes < 67e6
    assert sum(row.lang_pred == row.lang for row in predictions) >= 198


def test_predictions_match_reference_implementation(spark):
    langs = ["aa", "bb", "cc"]
    rows = [
        (n, generate_language_text(ALPHABETS[lang], n, 1 + n), "", lang)
        for lang in langs
        for n in range(6)
    ]
    features = {row: ngram_features(row[1]).tolist() for row in rows}
    counts = [
        Counter(f for row in rows if row[3] == lang for f in features[row])
        for lang in langs
    ]
    codewords = build_codewords(3)

    def compute_margin(row: tuple, bit: int) -> float:
        def log_likelihood(feature: int, sign: int) -> float:
            freqs = np.array(
                [lang_counts[feature] / lang_counts.total() for lang_counts in counts]
            )
            return math.log(
                0.99 * freqs[codewords[:, bit] == sign].mean() + 0.01 * freqs.mean()
            )

        log_odds = sum(
            log_likelihood(feature, 1) - log_likelihood(feature, -1)
            for feature in features[row]
        )
        return log_odds / math.sqrt(len(features[row]))

    margins = {
        row: np.array([compute_margin(row, bit) for bit in range(3)]) for row in rows
    }
    correct_counts = [
        1 + sum(margins[row] * codeword > 0 for row in rows if row[3] == lang)
        for lang, codeword in zip(langs, codewords)
    ]
    docs = documents(spark, rows)
    for prediction in fit_language_model(docs).identify(docs).collect():
        losses = (
            np.log1p(np.exp(-codeword * margins[prediction[:4]]))
            for codeword in codewords
        )
        scores = [
            math.exp(-np.average(loss, weights=weights))
            for loss, weights in zip(losses, correct_counts)
        ]
        assert prediction.lang_pred == langs[np.argmax(scores)]
        assert prediction.score == pytest.approx(max(scores) / sum(scores), abs=1e-5)
