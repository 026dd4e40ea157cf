"""Benchmark contamination detection using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
)

from tenorwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    document_key,
    unpack_row,
    materialize,
    materialize_with_cleanup,
)
from tenorwise.llm.phrase_index import PhraseIndex, tokenize_terms
from tenorwise.plans.joins import Lookup


def find_contamination(
    corpus: DataFrame | PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_pct: float = 5,
    slop: int = 0,
) -> DataFrame:
    """Report the overlap between each row of ``corpus`` and the items in ``benchmark``.

    Each sliding window of ``window`` words in an item's ``text`` is searched as an exact phrase, and
    shorter items are searched whole. A document word is a hit if it falls inside any match.
    Null and empty texts have no words. Duplicate ``item_id`` values are listed once, and items with
    a null id produce hits but are not listed. Other columns of both tables are ignored. A very long
    text is tokenized in a single task, which needs about ten times its size in memory.

    Args:
        corpus: documents, or a prebuilt index that can be reused across benchmarks.
        slop: maximum positional offset of each word of a window in a near match.

    Returns:
        The document key, ``doc_id``, ``n_words``, ``n_hit``, the hit ``spans`` as word positions
        (0-based ``start``, exclusive ``end``), ``item_ids`` as sorted strings, and ``contaminated``:
        true if at least one word, and at least ``min_hit_pct`` percent of all words, are hits.
        ``n_near_matches`` counts inexact window matches, which do not produce hits.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")

    def build_report() -> DataFrame:
        index = corpus if isinstance(corpus, PhraseIndex) else PhraseIndex.build(corpus)
        phrases, phrase_items = _build_benchmark_windows(benchmark, window)
        matches = index.search(phrases, slop)
        exact_matches = matches.where("distance = 0")
        near_match_counts = (
            matches.where("distance > 0").groupBy(*DOCUMENT_KEY_COLUMNS).count()
        )
        matched_items = (
            Lookup(phrase_items, ["phrase_id"])
            .join_to(
                exact_matches.select(*DOCUMENT_KEY_COLUMNS, "phrase_id").distinct(),
                "key_hash",
                count_on=exact_matches,
            )
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(array_sort(collect_set("item_id")).alias("item_ids"))
        )
        n_hit = coalesce("n_hit", lit(0))
        hits = _merge_hit_spans(exact_matches).join(
            matched_items.hint("merge"), DOCUMENT_KEY_COLUMNS
        )
        hits = hits.join(
            near_match_counts.withColumnRenamed("count", "n_near_matches"),
            DOCUMENT_KEY_COLUMNS,
            "full",
        )
        return (
            index.documents.drop("words")
            .join(hits.hint("merge"), DOCUMENT_KEY_COLUMNS, "left")
            .withColumns(
                {
                    "n_hit": n_hit,
                    "spans": coalesce("spans", array()),
                    "item_ids": coalesce("item_ids", array()),
                    "n_near_matches": coalesce("n_near_matches", lit(0)),
                    "contaminated": (n_hit > 0)
                    & (n_hit * 100 >= col("n_words") * min_hit_pct),
                }
            )
        )

    return materialize_with_cleanup(benchmark.sparkSession, build_report)


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged as contaminated in a :func:`find_contamination` report."""
    contaminated_keys = Lookup(
        report.where("contaminated").select(*DOCUMENT_KEY_COLUMNS).distinct(),
        DOCUMENT_KEY_COLUMNS,
    )
    return unpack_row(
        contaminated_keys.join_to(pack_row(docs, *document_key()), None, "left_anti")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows with a ``phrase_id``, and the mapping from phrases to items."""
    items = benchmark.select(
        col("item_id").cast("string"), tokenize_terms(col("text")).alias("words")
    ).where(array_size("words") > 0)
    starts = sequence(lit(1), greatest(array_size("words") - window + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window))
    windows = items.select("item_id", explode(ngrams).alias("terms"))
    phrases = materialize(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    windows_with_ids = windows.join(phrases.hint("merge"), "terms")
    return phrases, windows_with_ids.select("phrase_id", "item_id").distinct()


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into disjoint ``spans`` and count their words as ``n_hit``."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select(
            *DOCUMENT_KEY_COLUMNS, "start", (col("start") + col("length")).alias("end")
        )
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            array_sort(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
