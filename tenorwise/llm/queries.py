"""Queries that run the corpus operators on full tables in a directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from tenorwise.llm.collocations import mine_collocations
from tenorwise.llm.decontamination import find_contamination
from tenorwise.llm.frames import materialize
from tenorwise.llm.language import fit_language_model
from tenorwise.llm.main_text import extract_main_text
from tenorwise.llm.mixing import assign_cyclic_weights, plan_mix
from tenorwise.llm.near_duplicates import assign_duplicate_classes
from tenorwise.llm.piece_encoding import encode_texts
from tenorwise.llm.repeated_spans import remove_repeated_spans
from tenorwise.llm.resampling import draw, fit_importance, scan_words
from tenorwise.llm.sharding import assign_shards
from tenorwise.llm.site_lines import drop_boilerplate_lines
from tenorwise.llm.token_counts import LengthHistogram, with_token_counts
from tenorwise.llm.top_k import quantize, top_k

NUM_SHARDS = 16
WEIGHT_CYCLE = (1, 2, 3)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 integer inner products for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), scale=64).alias("vector")
    )
    return top_k(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of equal row count, stratified by source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    return assign_shards(materialize(doc_stats), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 13-word benchmark matches and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=13, min_hit_pct=5, slop=1).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near_matches",
    )


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, sf_dir, "documents"), col("source")
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by exact token length, with the quantile and truncated total per length."""
    return LengthHistogram.of(
        with_token_counts(read_table(spark, sf_dir, "documents"))
    ).rows


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a result hash."""
    deduplicated = remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), window=13
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at a weighted Jaccard similarity of 0.8 on five-word shingles."""
    classified = assign_duplicate_classes(read_table(spark, sf_dir, "documents"))
    return classified.select("doc_id", "class_id", "is_duplicate")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate words from each document to a corpus-sized mix with source weights 1, 2 and 3."""
    docs = read_table(spark, sf_dir, "documents")
    mix = plan_mix(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), max_epochs=3
    ).allocate(docs)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_like_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute importance weights against the benchmark and sample 5% of documents by weight."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    tokenized = scan_words(docs.select("doc_id", "text"))
    weighted = fit_importance(tokenized, benchmark, buckets=10_000, longest=3).weigh(
        tokenized
    )
    doc_stats = weighted.select("doc_id", "n_words", "n_features", "weight")
    ranked = draw(doc_stats, pct=5, min_words=20, seed=42)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 2,000 most strongly associated phrases of two to four words in each language."""
    docs = read_table(spark, sf_dir, "documents")
    return mine_collocations(docs, min_count=30, longest=4, absorbed_pct=80, top=2000)
