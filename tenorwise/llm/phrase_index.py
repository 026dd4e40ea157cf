"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document: each task inverts a subset of the documents into one segment.
Texts are shuffled once and postings never are, and the posting list of a very common term is spread
across all segments. Within a segment, posting lists are grouped into buckets sorted from rare to
common terms. A search reads only the buckets of each phrase's two rarest terms and intersects those
posting lists. It then verifies the few candidates against their documents' terms. Only DataFrame
functions are used.
"""

import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    greatest,
    inline,
    lead,
    lit,
    log2,
    posexplode,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    translate,
    trim,
    xxhash64,
)

from tenorwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    bloom_prefilter,
    materialize,
    materialize_with_cleanup,
)
from tenorwise.plans.joins import Lookup
from tenorwise.sources.folders import create_scratch_folder

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
_DELIMITERS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Target segment size. It is limited because sorting postings takes ten times the memory of the text.
POSTINGS_PER_SEGMENT = 750_000

# A term is common if its relative frequency is at least 1 / MAX_COMMON_TERMS. At most that many
# terms can qualify, which bounds the broadcast size. Each doubling in frequency moves a common term
# up one band.
MAX_COMMON_TERMS = 1 << 18

# A posting list key is the frequency band followed by term hash bits. Its high bits are the bucket.
_HASH_BITS = 58
_BUCKET_BITS = 10

_POSTING_LIST_KEY = ["list_key"]
_DOCUMENT_POSTING_KEY = ["list_key", "key_hash"]


def tokenize_terms(text: Column) -> Column:
    """Split ``text`` into terms, lowercasing ASCII letters. Null yields an empty array."""
    return array_remove(split(_normalize_text(text), " "), "")


def _normalize_text(text: Column) -> Column:
    translated = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + _DELIMITERS,
        string.ascii_lowercase + " " * len(_DELIMITERS),
    )
    return trim(regexp_replace(translated, "  +", " "))


def _explode_term_positions(texts: DataFrame) -> DataFrame:
    terms = texts.select(
        "key_hash", posexplode(split("words", " ")).alias("position", "term")
    )
    return terms.select(xxhash64("term").alias("term_hash"), "key_hash", "position")


def _posting_bucket() -> Column:
    return shiftright("list_key", _HASH_BITS - _BUCKET_BITS).cast("int").alias("bucket")


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index, persisted as three tables.

    Attributes:
        documents: the document key, ``doc_id``, ``n_words`` and space-joined ``words`` of each row.
        dictionary: the ``count`` and ``list_key`` of each ``term_hash``.
        postings: one row per term occurrence, with its ``list_key``, ``bucket``, document
            ``key_hash`` and zero-based ``position``.
    """

    documents: DataFrame
    dictionary: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> Self:
        """Index every term of ``docs`` into a new ``folder``, which defaults to a scratch folder."""
        folder = folder or create_scratch_folder(docs.sparkSession)
        texts = docs.select(
            *document_key(), "doc_id", _normalize_text(col("text")).alias("words")
        )
        n_words_sql = "octet_length(words) - octet_length(replace(words, ' ')) + bigint(words <> '')"
        documents = materialize(
            texts.withColumn("n_words", expr(n_words_sql)), f"{folder}/documents"
        )
        total_words = documents.agg(F.sum("n_words")).first()[0] or 1
        non_empty_docs = documents.where(col("n_words") > 0).select("key_hash", "words")

        log_frequency = floor(log2(col("count") / total_words * MAX_COMMON_TERMS))
        band_prefix = shiftleft(coalesce("band", lit(0)), _HASH_BITS)
        list_key = (
            band_prefix + shiftrightunsigned("term_hash", 64 - _HASH_BITS)
        ).alias("list_key")
        term_counts = (
            _explode_term_positions(non_empty_docs).groupBy("term_hash").count()
        )
        banded_terms = term_counts.withColumn(
            "band", greatest(log_frequency + 1, lit(0))
        )
        dictionary = materialize(
            banded_terms.select("*", list_key), f"{folder}/dictionary"
        )
        common_terms = dictionary.where(col("band") > 0).select("term_hash", "band")
        postings = (
            _explode_term_positions(
                non_empty_docs.repartition(total_words // POSTINGS_PER_SEGMENT + 1)
            )
            .join(broadcast(common_terms), "term_hash", "left")
            .select(list_key, "key_hash", "position")
            .sortWithinPartitions("list_key")
            .select("*", _posting_bucket())
        )
        return cls(documents, dictionary, materialize(postings, f"{folder}/postings"))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an existing index from ``folder``."""
        table_names = "documents", "dictionary", "postings"
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in table_names))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase_id`` and ``terms``.

        Each posting of a phrase's rarest term gives a candidate ``start``. The candidate matches if
        every other term occurs within ``slop`` positions of its expected position, so a ``slop`` of
        0 is an exact phrase match. Ties for the rarest term go to the earliest one. A phrase with a
        null id or no terms never matches, and duplicate documents are reported once.

        Returns:
            The document key, ``phrase_id``, the phrase ``length``, ``start``, and ``distance``: the
            total displacement of the terms from their expected positions.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        queries = phrases.where(col("phrase_id").isNotNull()).select(
            "phrase_id", "terms"
        )

        def find_matches() -> DataFrame:
            return self._confirmed(
                materialize(self._intersect(self._rarest(queries), slop)), queries, slop
            )

        return materialize_with_cleanup(phrases.sparkSession, find_matches)

    def lists_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings in every bucket that holds a ``list_key`` of ``terms``.

        Parquet predicate pushdown skips the other buckets.
        """
        buckets = terms.select(_posting_bucket()).dropna()
        buckets_by_band = buckets.groupBy(shiftright("bucket", _BUCKET_BITS)).agg(
            collect_set("bucket")
        )
        predicates = (
            f"bucket IN ({', '.join(map(str, bucket_ids))})"
            for _, bucket_ids in buckets_by_band.collect()
        )
        return self.postings.where(" OR ".join(["false", *predicates])).drop("bucket")

    def _rarest(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's two rarest terms as ``pair``. A one-term phrase repeats its term."""
        terms = phrases.select(
            "phrase_id", posexplode("terms").alias("offset", "term")
        ).withColumn("term_hash", xxhash64("term"))
        dictionary_lookup = Lookup(
            bloom_prefilter(self.dictionary, terms, ["term_hash"]), ["term_hash"]
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        term = struct("list_key", "offset")
        return materialize(
            dictionary_lookup.join_to(terms, "phrase_id", "left")
            .select(
                "phrase_id",
                row_number().over(rarity_window).alias("rarity"),
                array(term, coalesce(lead(term).over(rarity_window), term)).alias(
                    "pair"
                ),
            )
            .where("rarity = 1 AND pair[0].list_key IS NOT NULL")
        )

    def _intersect(self, term_pairs: DataFrame, slop: int) -> DataFrame:
        """Intersect each pair's offset-adjusted posting lists to get candidate start positions."""
        terms = term_pairs.select(inline("pair"))
        postings = materialize(
            bloom_prefilter(self.lists_of(terms), terms, _POSTING_LIST_KEY)
        )
        first_term_lookup = Lookup(
            term_pairs.withColumn("list_key", expr("pair[0].list_key")),
            _POSTING_LIST_KEY,
        )
        first_postings = materialize(
            bloom_prefilter(postings, first_term_lookup.rows, _POSTING_LIST_KEY)
        )
        candidates = materialize(
            first_term_lookup.join_to(first_postings, spread_by="key_hash").selectExpr(
                "key_hash",
                "phrase_id",
                "position - pair[0].offset AS start",
                "pair[1].list_key AS list_key",
                "start + pair[1].offset AS place",
            )
        )
        second_postings = materialize(
            bloom_prefilter(postings, candidates, _DOCUMENT_POSTING_KEY).distinct()
        )
        return (
            bloom_prefilter(candidates, second_postings, _DOCUMENT_POSTING_KEY)
            .distinct()
            .withColumn(
                "position", expr(f"explode(sequence(place - {slop}, place + {slop}))")
            )
            .join(
                second_postings.hint("merge"),
                [*_DOCUMENT_POSTING_KEY, "position"],
                "left_semi",
            )
            .select("key_hash", "phrase_id", "start")
            .distinct()
        )

    def _confirmed(
        self, candidates: DataFrame, phrases: DataFrame, slop: int
    ) -> DataFrame:
        """Keep ``candidates`` that match all terms. Only documents with a candidate are shuffled."""
        candidates_by_doc = (
            Lookup(phrases, ["phrase_id"])
            .join_to(candidates, spread_by="key_hash")
            .groupBy("key_hash")
            .agg(collect_list(struct("phrase_id", "start", "terms")).alias("asked"))
        )
        texts = bloom_prefilter(
            self.documents.select(*DOCUMENT_KEY_COLUMNS, "words"),
            candidates,
            ["key_hash"],
        )
        displacement_sql = f"""array_min(transform(sequence(-{slop}, {slop}),
            step -> if(get(words, one.start + offset + step) = term, abs(step), NULL)))"""
        distance_sql = f"reduce(transform(one.terms, (term, offset) -> {displacement_sql}), 0L, (a, b) -> a + b)"
        match_fields_sql = f"one.phrase_id, size(one.terms), one.start, {distance_sql}"
        return (
            texts.distinct()
            .withColumn("words", split("words", " "))
            .join(candidates_by_doc.hint("merge"), "key_hash")
            .selectExpr(
                *DOCUMENT_KEY_COLUMNS,
                f"inline(transform(asked, one -> struct({match_fields_sql})))",
            )
            .toDF(*DOCUMENT_KEY_COLUMNS, "phrase_id", "length", "start", "distance")
            .where(col("distance").isNotNull())
        )
