"""Per-language collocation mining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    size,
    split,
    struct,
)

from tenorwise.llm.frames import materialize, materialize_with_cleanup
from tenorwise.llm.ngram_counts import NgramIndex
from tenorwise.plans.joins import Lookup
from tenorwise.plans.ordering import with_row_number

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    corpus: DataFrame | NgramIndex,
    min_count: int = 30,
    longest: int = 4,
    absorbed_pct: int = 80,
    top: int | None = None,
) -> DataFrame:
    """Rank each language's phrases of 2 to ``longest`` words that occur at least ``min_count`` times.

    A split divides a phrase that occurs ``a`` times into parts that occur ``l`` and ``r`` times. Its
    score is the Dice coefficient ``2a / (l + r)`` in millionths, rounded down. A phrase is scored by
    its weakest split, with ties going to the first. A phrase is dropped if a longer candidate
    contains it and has at least ``absorbed_pct`` percent of its count. All arithmetic is exact.

    See :meth:`NgramIndex.build` for tokenization and the handling of irregular rows. Only ``text``
    and ``lang`` are read, and a corpus without frequent phrases returns no rows.

    Args:
        corpus: documents, or a prebuilt index that can be reused with different settings.
        top: maximum number of phrases to return per language; defaults to all.

    Returns:
        ``lang``, 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's word count ``n``,
        ``score``, and the phrase's number of frequent one-word ``left_extensions`` and
        ``right_extensions``. Ties are broken by descending ``a``, then by the phrase's bytes.
    """
    is_index = isinstance(corpus, NgramIndex)

    def build_ranking() -> DataFrame:
        index = corpus if is_index else NgramIndex.build(corpus, longest)
        frequent_phrases = index.frequent_phrases(min_count, longest)
        candidates = frequent_phrases.where(col("phrase").contains(" ")).select(
            *_PHRASE_KEY, col("count").alias("a"), split("phrase", " ").alias("words")
        )
        scored = _score_weakest_splits(candidates, frequent_phrases).join(
            _find_phrase_extensions(candidates), _PHRASE_KEY, "left"
        )
        is_absorbed = 100 * _to_decimal(
            "commonest_extension"
        ) >= absorbed_pct * _to_decimal("a")
        collocations = materialize(
            scored.where(~coalesce(is_absorbed, lit(False))).fillna(0)
        )

        with_sort_keys = collocations.withColumns(
            {"by_score": -col("score"), "by_count": -col("a")}
        )
        ranked = with_row_number(
            with_sort_keys, ["lang"], ["by_score", "by_count", "phrase"], "rank"
        )
        top_ranked = ranked if top is None else ranked.where(col("rank") <= top)
        with_totals = Lookup(index.word_totals(), ["lang"]).join_to(
            top_ranked, spread_by="rank"
        )
        metric_cols = "a", "l", "r", "n", "score", "left_extensions", "right_extensions"
        return with_totals.select("lang", "rank", "phrase", *metric_cols)

    return materialize_with_cleanup(
        (corpus.shards if is_index else corpus).sparkSession, build_ranking
    )


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(20)")


def _score_weakest_splits(
    candidates: DataFrame, frequent_phrases: DataFrame
) -> DataFrame:
    """Return the ``score``, ``l`` and ``r`` of each candidate's weakest split.

    Both parts of a frequent phrase are also frequent, so their counts are in ``frequent_phrases``.
    """
    splits = candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
    prefix, suffix = (
        f"substring_index(phrase, ' ', {n})" for n in ("cut", "cut - size(words)")
    )
    parts = splits.selectExpr(
        *_PHRASE_KEY,
        "a",
        "cut",
        f"stack(2, true, {prefix}, false, {suffix}) AS (is_first, part)",
    )
    part_counts = Lookup(
        frequent_phrases.withColumnRenamed("phrase", "part"), ["lang", "part"]
    )
    score = call_function(
        "div", 2 * MAX_SCORE * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    )
    return (
        part_counts.join_to(parts, spread_by="phrase")
        .repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "a", "cut")
        .agg(
            expr("sum(if(is_first, count, 0)) AS l"),
            expr("sum(if(is_first, 0, count)) AS r"),
        )
        .groupBy(*_PHRASE_KEY, "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select(*_PHRASE_KEY, "a", "weakest.*")
    )


def _find_phrase_extensions(candidates: DataFrame) -> DataFrame:
    """For each multi-word phrase, aggregate the candidates that extend it by one word on either side.

    Longer extensions can be ignored, as they never occur more often than a one-word extension.
    """
    without_first, without_last = (
        f"substring_index(phrase, ' ', {n})"
        for n in ("1 - size(words)", "size(words) - 1")
    )
    return (
        candidates.where(size("words") > 2)
        .selectExpr(
            "lang",
            "a",
            f"stack(2, true, {without_first}, false, {without_last}) AS (left, phrase)",
        )
        .groupBy(*_PHRASE_KEY)
        .agg(
            F.max("a").alias("commonest_extension"),
            count_if("left").alias("left_extensions"),
            count_if(~col("left")).alias("right_extensions"),
        )
    )
