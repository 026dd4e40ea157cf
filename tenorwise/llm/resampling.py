"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log likelihood
ratio under the two models. Adding Gumbel noise and taking the top scores samples without
replacement, in proportion to that ratio. Weights are fixed-point thousandths, so sums are exact.

Each task shuffles one count per bucket, regardless of input size or n-gram frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    floor,
    lit,
    log,
    percentile_approx,
    sha2,
    substring,
    when,
)

from tenorwise.functions.arrow import to_struct_array
from tenorwise.llm.batches import Batches, pieces, iter_text_bytes
from tenorwise.llm.frames import pack_row, unpack_row, materialize
from tenorwise.llm.ngram_buckets import (
    PAYLOAD_DTYPE,
    hash_ngrams_from_payloads,
    hash_ngrams,
    compute_word_payloads,
)
from tenorwise.plans.ordering import with_row_number

# Logarithms are multiplied by this factor and stored as integers.
FIXED_POINT_SCALE = 1000

# The per-bucket log ratios are serialized with each task, at eight bytes per bucket.
MAX_BUCKETS = 1 << 22

# Rows within this quantile margin below the sampling cutoff are also ranked. The approximate
# percentile's error is a tenth of the margin.
_RANK_MARGIN = 0.001

WORD_PAYLOADS_COLUMN = "word_payloads"


def scan_words(docs: DataFrame) -> DataFrame:
    """Materialize ``docs`` with ``text`` replaced by word checksums in ``WORD_PAYLOADS_COLUMN``.

    Tokenization dominates the cost of both fitting and weighting. Both accept this table in place
    of ``docs``, so a corpus used for both is tokenized only once.
    """

    @arrow_udf("binary")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        packed = []
        for chunk in pieces([pa.record_batch({"text": texts})]):
            payloads = compute_word_payloads(iter_text_bytes(chunk["text"]))
            ends = np.flatnonzero(payloads == 0) + 1
            packed += [words.tobytes() for words in np.split(payloads, ends[:-1])]
        return pa.array(packed, pa.binary())

    return materialize(
        docs.withColumn(WORD_PAYLOADS_COLUMN, tokenize_udf("text")).drop("text")
    )


def _get_words_column(docs: DataFrame) -> str:
    return (
        WORD_PAYLOADS_COLUMN
        if WORD_PAYLOADS_COLUMN in docs.columns and "text" not in docs.columns
        else "text"
    )


def _buckets(
    values: pa.Array, column: str, longest: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if column == "text":
        return hash_ngrams(iter_text_bytes(values), longest, buckets)
    return hash_ngrams_from_payloads(
        np.frombuffer(b"".join(iter_text_bytes(values)), PAYLOAD_DTYPE),
        longest,
        buckets,
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Log likelihood ratios (``gains``) per hash bucket, for n-grams of up to ``longest`` words."""

    gains: np.ndarray
    longest: int

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios.

        Features are all word n-grams in the full ``text``, including repeats. All three columns are
        0 if the text is null or has no words. A very long text needs about 30 times its size in
        memory.
        """
        column = _get_words_column(docs)

        @arrow_udf("n_words long, n_features long, weight long")
        def weight_udf(texts: pa.Array) -> pa.Array:
            chunks = pieces([pa.record_batch({"text": texts})])
            sums = [self._sums(chunk["text"], column) for chunk in chunks]
            n_words, n_features, weight = np.hstack([np.empty((3, 0), np.int64), *sums])
            return to_struct_array(
                n_words=n_words, n_features=n_features, weight=weight
            )

        rows = pack_row(docs, weight_udf(column).alias("sums"))
        return unpack_row(
            rows, **{name: col("sums")[name] for name in weight_udf.returnType.names}
        )

    def _sums(self, texts: pa.Array, column: str) -> np.ndarray:
        counts = []
        weights = np.zeros(len(texts), np.int64)
        for rows, bucket_ids in _buckets(texts, column, self.longest, len(self.gains)):
            counts.append(np.bincount(rows, minlength=len(texts)))
            np.add.at(weights, rows, self.gains[bucket_ids])
        return np.stack([counts[0], sum(counts), weights])


def fit_importance(
    docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 3
) -> ImportanceModel:
    """Count the hashed n-grams in both tables and compute each bucket's log likelihood ratio.

    The ratio is the bucket's relative frequency in ``target`` over that in ``docs``; its scaled log
    is rounded down. Counts use add-one smoothing, so either table may be empty. Duplicate rows are
    counted each time.
    """
    if not 1 <= buckets <= MAX_BUCKETS or longest < 1:
        raise ValueError(
            f"there must be 1 to {MAX_BUCKETS} buckets, and n-grams of a word or more"
        )
    corpus_counts, target_counts = (
        _collect_bucket_counts(table, buckets, longest) + 1.0
        for table in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        np.array([math.floor(FIXED_POINT_SCALE * math.log(r)) for r in ratios]), longest
    )


def _collect_bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    column = _get_words_column(docs)
    count_partition = partial(
        _count_buckets, column=column, buckets=buckets, longest=longest
    )
    totals = (
        docs.select(col(column).alias("text"))
        .mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_buckets(
    batches: Batches, column: str, buckets: int, longest: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for chunk in pieces(batches):
        for _, bucket_ids in _buckets(chunk["text"], column, longest, buckets):
            counts += np.bincount(bucket_ids, minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )


def draw(
    weighted_docs: DataFrame, pct: float = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add each row's ``score`` and a 1-based ``rank``, which is null for rows not sampled.

    Among rows with at least ``min_words``, the top ``pct`` percent by score are sampled, rounding
    the count down. Ties go to the smaller ``doc_id``. The noise depends only on ``seed`` and
    ``doc_id``, so results are deterministic and a smaller sample is a prefix of a larger one. A
    null ``doc_id`` is hashed as an empty string and wins ties. Duplicate rows get the same score
    and consecutive ranks.

    All columns of ``weighted_docs`` are materialized once, so drop the text if it is not needed.
    Only rows near the top are shuffled, and they are ranked in range partitions, not in one task.
    """
    if not 0 <= pct <= 100:
        raise ValueError("the percentage to draw must be from 0 to 100")
    score = (col("weight") + _gumbel_noise(seed)).alias("score")
    rows = materialize(
        pack_row(
            weighted_docs, "doc_id", score, (col("n_words") >= min_words).alias("fit")
        )
    )
    cutoff_quantile = max(1 - pct / 100 - _RANK_MARGIN, 0.0)
    approx_cutoff = percentile_approx(
        "score", cutoff_quantile, round(10 / _RANK_MARGIN)
    )
    eligible_count, min_score = rows.where("fit").agg(count("*"), approx_cutoff).first()
    sample_size = math.floor(Fraction(str(pct)) * eligible_count / 100)

    is_candidate = coalesce(col("fit") & (col("score") >= lit(min_score)), lit(False))
    candidates = rows.where(is_candidate).withColumn("falling", -col("score"))
    ranked = with_row_number(candidates, [], ["falling", "doc_id"], "rank")
    all_rows = ranked.unionByName(rows.where(~is_candidate), allowMissingColumns=True)
    rank = when(col("rank") <= sample_size, col("rank"))
    return unpack_row(all_rows, score=col("score"), rank=rank)


def _gumbel_noise(seed: int) -> Column:
    hash_input = concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string"))
    uniform = (
        conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2**32
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))
