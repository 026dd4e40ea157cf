"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1 and -1 values. Each bit splits the languages into two classes
and has a naive Bayes classifier over hashed character n-grams. The predicted language is the one
whose codeword has the lowest loss given the classifier margins. Each bit's loss is weighted by its
training accuracy on that language (Escalera, Pujol and Radeva, 2010), so a few bit errors are
tolerated.

Codewords have at most 63 bits, regardless of the number of languages. The classifiers are trained
in Spark and broadcast once, taking at most 2**18 n-grams x 63 bits x 4 bytes, or 66 MB.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    pmod,
    posexplode,
    xxhash64,
)

from tenorwise.functions.arrow import (
    matrix_to_list_array,
    list_array_to_matrix,
    to_struct_array,
)
from tenorwise.llm.batches import Batches, pieces, mix64, iter_text_strings
from tenorwise.llm.frames import pack_row, unpack_row, materialize
from tenorwise.llm.shipping import broadcast_with_code
from tenorwise.plans.joins import Lookup

UNDETERMINED_LANG = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18

# Weight for interpolating each language's n-gram distribution with the mean over all languages.
SMOOTHING = 0.01

_CODE_BLOCK = 64
_NGRAMS_PER_CHUNK = 1 << 16
_TEXTS_PER_CHUNK = 512
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix with one row of +1 and -1 values per language.

    With four or more languages, any two rows differ in at least four bits. Up to four languages
    use an exhaustive code; more use rows of a Hadamard matrix. Each additional block of 64
    languages reuses those rows with a pseudorandom half of the bits flipped.
    """
    if num_languages < 2:
        return np.ones((num_languages, 0), int)
    if num_languages <= 4:
        return np.array(
            [(1, *rest) for rest in product((1, -1), repeat=num_languages - 1)][1:]
        ).T
    bits = np.arange(
        1, min(1 << (num_languages - 1).bit_length(), _CODE_BLOCK), dtype=np.uint64
    )
    blocks, rows = np.divmod(
        np.arange(num_languages, dtype=np.uint64)[:, None], _CODE_BLOCK
    )
    return np.where((np.bitwise_count(rows & bits) ^ mix64(blocks) >> bits) & 1, -1, 1)


def ngram_features(text: str) -> np.ndarray:
    """Hash all character n-grams of the lowercased text, collapsing non-letters to one space."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), 32)
    code_points = code_points[is_letter | np.append(True, is_letter[:-1])]
    if len(code_points) == 1:
        return code_points[:0]
    ngrams = [code_points * _FIBONACCI_HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(
            (ngrams[-1][:-1] + code_points[offset:]) * _FIBONACCI_HASH_MULTIPLIER
        )
    return np.concatenate(ngrams) >> 32 - FEATURE_BITS


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's margin for every bit, and a mask of the texts that contain a letter.

    Log odds are divided by the square root of the n-gram count, because n-grams overlap and repeat.
    """
    totals = np.zeros((len(texts), weights.shape[1]))
    counts = np.zeros(len(texts))
    ones = np.ones(_NGRAMS_PER_CHUNK, np.float32)
    for row, features in enumerate(map(ngram_features, iter_text_strings(texts))):
        counts[row] = len(features)
        for start in range(0, len(features), _NGRAMS_PER_CHUNK):
            log_odds = weights.take(features[start : start + _NGRAMS_PER_CHUNK], axis=0)
            totals[row] += ones[: len(log_odds)] @ log_odds
    return totals / np.sqrt(np.maximum(counts, 1))[:, None], counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model. Its size grows by about 1 KB per language.

    Attributes:
        code: the codeword of each of the ``languages``.
        weights: the log odds of each n-gram hash for each bit.
        reliability: the weight of each bit's loss, per language. Each row sums to 1.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Score each row and language as the softmax of the negative weighted logistic loss."""
        loss = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        likelihoods = np.exp(loss.min(axis=1, keepdims=True, initial=np.inf) - loss)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def identify(self, docs: DataFrame, min_score_gap: float = 0.1) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, using the full ``text``.

        A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties go to
        the language that sorts first. A text that is null or has no letters is labelled ``und``,
        scores 0 and is ambiguous. The same applies to every text if the model has no languages.
        """
        packed_df = pack_row(docs, self._prediction(docs, min_score_gap).alias("guess"))
        output_cols = "lang_pred", "score", "ambiguous"
        return unpack_row(
            packed_df, **{name: col("guess")[name] for name in output_cols}
        )

    def keep_identified(self, docs: DataFrame, min_score_gap: float = 0.1) -> DataFrame:
        """Return the rows of ``docs`` that :meth:`identify` does not flag as ambiguous."""
        return docs.where(~self._prediction(docs, min_score_gap)["ambiguous"])

    def _prediction(self, docs: DataFrame, min_score_gap: float) -> Column:
        broadcast_model = broadcast_with_code(docs.sparkSession, self)

        @arrow_udf("lang_pred string, score double, ambiguous boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            starts = range(0, len(texts) or 1, _TEXTS_PER_CHUNK)
            chunks = (texts.slice(start, _TEXTS_PER_CHUNK) for start in starts)
            return pa.concat_arrays(
                [
                    broadcast_model.value._predict(chunk, min_score_gap)
                    for chunk in chunks
                ]
            )

        return predict_language("text")

    def _predict(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        # Pad with two placeholder labels so that every text has a best and a second-best score.
        labels = pa.array([UNDETERMINED_LANG, UNDETERMINED_LANG, *self.languages])
        margins, has_letters = _compute_margins(texts, self.weights)
        scores = np.pad(self.decode(margins) * has_letters[:, None], [(0, 0), (2, 0)])
        second_score, top_score = np.sort(scores, axis=1)[:, -2:].T
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)),
            score=top_score,
            ambiguous=(top_score == 0) | (top_score - second_score < min_score_gap),
        )


def fit_language_model(
    labelled_df: DataFrame, rows_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on the full ``text`` of rows with a ``lang`` label and at least one letter.

    Args:
        rows_per_language: the cap on training rows. A language with more is downsampled to about
            this many, by a hash of ``doc_id`` and text. Languages are weighted equally regardless.
    """
    valid_df = labelled_df.where(col("lang").isNotNull() & col("text").isNotNull())
    lang_counts = Lookup(valid_df.groupBy("lang").count(), ["lang"])
    is_sampled = pmod(xxhash64("doc_id", "text"), col("count")) < rows_per_language
    with_counts_df = lang_counts.join_to(
        valid_df.select("doc_id", "lang", "text"), spread_by="doc_id"
    )
    sample_df = with_counts_df.where(is_sampled).select("lang", "text")

    ngram_counts_df = materialize(
        sample_df.mapInArrow(_count_ngrams, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    totals = (
        ngram_counts_df.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .toArrow()
        .sort_by("lang")
    )
    languages = tuple(totals["lang"].to_pylist())
    codewords = build_codewords(len(totals))
    weights = _compute_bit_weights(ngram_counts_df, totals, codewords)
    return LanguageModel(
        languages,
        codewords,
        weights,
        _estimate_bit_reliability(sample_df, languages, codewords, weights),
    )


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        features_by_lang = defaultdict(list)
        for lang, text in zip(
            chunk["lang"].to_pylist(), iter_text_strings(chunk["text"])
        ):
            features_by_lang[lang].append(ngram_features(text))
        while features_by_lang:
            lang, feature_arrays = features_by_lang.popitem()
            counts = np.zeros(1 << FEATURE_BITS, np.int64)
            for features in feature_arrays:
                np.add.at(counts, features, 1)
            feature_ids = np.flatnonzero(counts)
            labels = pa.repeat(lang, len(feature_ids))
            yield pa.record_batch(
                {"lang": labels, "feature": feature_ids, "count": counts[feature_ids]}
            )


def _compute_bit_weights(
    ngram_counts_df: DataFrame, totals: pa.Table, codewords: np.ndarray
) -> np.ndarray:
    """Compute the log odds between the mean n-gram distributions of each bit's two classes."""
    num_languages, num_bits = codewords.shape
    weights = np.zeros((1 << FEATURE_BITS, num_bits), np.float32)
    if not num_bits:
        return weights
    lang_table = totals.append_column(
        "codeword", pa.array((codewords > 0) @ (1 << np.arange(num_bits)))
    )
    lookup = Lookup(ngram_counts_df.sparkSession.createDataFrame(lang_table), ["lang"])

    def smoothed_mean_sql(sum_sql: str, class_size: int) -> str:
        return f"({(1 - SMOOTHING) / class_size}D * {sum_sql} + {SMOOTHING / num_languages}D * sum(share))"

    def log_odds_sql(bit: int, num_positive: int) -> str:
        positive_sum = f"sum(share * getbit(codeword, {bit}))"
        negative_mean = smoothed_mean_sql(
            f"(sum(share) - {positive_sum})", num_languages - num_positive
        )
        return f"float(ln({smoothed_mean_sql(positive_sum, num_positive)} / {negative_mean}))"

    log_odds_exprs = ", ".join(
        map(log_odds_sql, range(num_bits), (codewords > 0).sum(axis=0).tolist())
    )
    weights_df = (
        lookup.join_to(ngram_counts_df, spread_by=None)
        .withColumn("share", col("count") / col("total"))
        .groupBy("feature")
        .agg(expr(f"array({log_odds_exprs}) AS weights"))
    )
    for batch in weights_df.toArrow().to_batches():
        weights[batch["feature"].to_numpy()] = list_array_to_matrix(
            batch["weights"], num_bits
        )
    return weights


def _estimate_bit_reliability(
    sample_df: DataFrame,
    languages: tuple[str, ...],
    codewords: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each bit's smoothed training accuracy, normalized to sum to 1 per language."""
    accuracy = np.ones(codewords.shape)
    if codewords.size:
        broadcast_weights = broadcast_with_code(sample_df.sparkSession, weights)
        vote_rates_df = (
            sample_df.mapInArrow(
                partial(_predict_votes, weights=broadcast_weights),
                "lang string, votes array<boolean>",
            )
            .select("lang", posexplode("votes").alias("bit", "vote"))
            .groupBy("lang", "bit")
            .agg((count_if("vote") + 1) / (count("*") + 2))
        )
        lang_index = {lang: index for index, lang in enumerate(languages)}
        for lang, bit, positive_rate in vote_rates_df.collect():
            accuracy[lang_index[lang], bit] = (
                positive_rate
                if codewords[lang_index[lang], bit] > 0
                else 1 - positive_rate
            )
        broadcast_weights.unpersist()
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _predict_votes(batches: Batches, weights: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        margins, has_letters = _compute_margins(batch["text"], weights.value)
        votes = pa.record_batch(
            {"lang": batch["lang"], "votes": matrix_to_list_array(margins > 0)}
        )
        yield votes.filter(has_letters)
