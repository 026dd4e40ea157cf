"""Training data pipeline: language ID, deduplication, decontamination, mixing and sharding.

Each stage takes the session, the output of the previous stage, and the input table directory. All
stages except the last preserve the input columns. Null and duplicate ids, duplicate rows, extra
columns and empty tables are all accepted; the operators define how each case is handled.

Each text is processed whole in a single task, so a very long one needs up to 20 times its size in
memory. The first stage drops null and empty texts. If passed directly to a later stage, they match
no benchmark item, have zero weight in the mix and still occupy a slot; empty texts are treated as
duplicates of each other.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenorwise.llm.decontamination import drop_contaminated, find_contamination
from tenorwise.llm.frames import materialize_with_cleanup
from tenorwise.llm.language import fit_language_model
from tenorwise.llm.mixing import assign_cyclic_weights, plan_mix
from tenorwise.llm.near_duplicates import drop_near_duplicates
from tenorwise.llm.queries import NUM_SHARDS, WEIGHT_CYCLE, read_table
from tenorwise.llm.sharding import assign_shards, repartition_by_slot


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labelled rows, and drop texts with no letters or no clear language."""
    return fit_language_model(docs).keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match cyclic source weights of 1, 2, 3."""
    return plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)).take(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, stratified so each shard matches the overall mixture."""
    return repartition_by_slot(assign_shards(docs, NUM_SHARDS))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
