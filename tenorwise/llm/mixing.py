"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each document gets a hash, its ``draw``. A source is repeated for as many full epochs as fit its
target, and the remainder is filled with the documents whose hash is below a threshold. The
threshold is found from a histogram of sizes over the leading bits of the hash. Only the bucket in
which the budget runs out is refined with further bits, so documents are never sorted. All budgets
use the same hashes, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tenorwise.llm.frames import (
    pack_row,
    unpack_row,
    source_key,
    materialize,
    materialize_with_cleanup,
)
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.plans.ordering import with_row_number

DRAW_BITS = 60
BUCKET_BITS = 12


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    sources_df = checkpoint(docs.select("source", source_key()).distinct())
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    weight = array(*(lit(float(weight)) for weight in cycle))[cycle_index]
    numbered_df = with_row_number(sources_df, [], ["source_key"], "place")
    return numbered_df.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """A per-source sampling plan for each of the ``budgets``. Created by :func:`plan_mix`.

    Attributes:
        cuts: one row per source and ``budget``, with the ``source_size``, the ``target``, its full
            ``epochs`` and the hash ``threshold`` below which a document gets one extra copy.
    """

    cuts: DataFrame
    budgets: tuple[float, ...]
    size: Column
    draw: Column

    def allocate(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies).

        ``budget`` must be one of the planned budgets, and defaults to the first.
        """
        allocated_df = self._counted(docs, budget).withColumn(
            "taken", col("size") * col("copies")
        )
        output_cols = "size", "source_size", "target", "copies", "taken"
        return unpack_row(allocated_df, **{name: col(name) for name in output_cols})

    def take(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the mix: each row of ``docs`` repeated ``copies`` times, which may be zero."""
        repeats = explode(array_repeat(lit(True), col("copies")))
        return unpack_row(self._counted(docs, budget).select("row", repeats))

    def _counted(self, docs: DataFrame, budget: float | None) -> DataFrame:
        budget = self.budgets[0] if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"budget {budget} is not among those planned, {self.budgets}"
            )
        thresholds = Lookup(self.cuts.where(col("budget") == budget), ["source_key"])
        joined_df = thresholds.join_to(
            pack_row(docs, source_key(), self.size, self.draw), spread_by="draw"
        )
        extra_copy = (col("draw") < col("threshold")).cast("int")
        return joined_df.withColumn("copies", col("epochs").cast("int") + extra_copy)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget across the sources of ``docs`` by ``weights`` and find their thresholds.

    A target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by
    weight. The sampled size of a source is within half a document of its target. Duplicates of the
    same ``doc_id`` and text share a hash, and count as one document for that bound. Results are
    deterministic regardless of partitioning. A null ``source`` is treated as a separate source, a
    source without a positive weight contributes nothing, and a null size counts as 0. A very long
    text is only measured, never shuffled, and is included in full or not at all.

    Args:
        weights: a ``weight`` per ``source``. Rows for the same source are summed.
        budgets: the sizes of the mixes, as fractions of the total size of ``docs``.
        size: the document size, such as a token count column. Defaults to the word count.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs budgets that are not negative, and at least one epoch"
        )
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    size = coalesce(
        (word_count() if size is None else size).cast("long"), lit(0)
    ).alias("size")
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    draw = shiftrightunsigned(doc_hash, 64 - DRAW_BITS).alias("draw")

    def compute_thresholds() -> DataFrame:
        draws_df = materialize(docs.select(source_key(), size, draw))
        sizes_df = draws_df.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        weights_df = weights.groupBy(source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        joined_df = sizes_df.join(weights_df.hint("merge"), "source_key", "left")
        sources_df = checkpoint(
            joined_df.withColumn("weight", greatest("weight", lit(0.0)))
        )
        target_dfs = (
            _allocate_targets(sources_df, budget, max_epochs) for budget in budgets
        )
        return _find_thresholds(draws_df, reduce(DataFrame.unionByName, target_dfs))

    return MixPlan(
        materialize_with_cleanup(docs.sparkSession, compute_thresholds),
        budgets,
        size,
        draw,
    )


def _allocate_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling.

    The size per unit of weight is raised until the uncapped sources absorb the remaining budget.
    """
    max_size = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (max_size <= weight * level)
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        (next_level,) = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    return sources_df.withColumns(
        {"budget": lit(budget), "target": least(weight * level, max_size)}
    )


def _find_thresholds(draws_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find each target's hash threshold by radix selection, ``BUCKET_BITS`` bits at a time.

    Each pending search tracks the ``prefix`` of its boundary bucket and the size still needed from
    that bucket (``wanted``).
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan_cols = ["source_key", "budget", "source_size", "target", "epochs"]
    pending_df = targets_df.withColumn("epochs", epochs).select(
        *plan_cols,
        lit(0).cast("long").alias("prefix"),
        (col("target") - col("epochs") * col("source_size")).alias("wanted"),
    )
    remaining = col("wanted")
    resolved_dfs = [
        pending_df.where(remaining <= 0).select(
            *plan_cols, col("prefix").alias("threshold")
        )
    ]
    pending_df = pending_df.where(remaining > 0)

    for shift in range(DRAW_BITS, 0, -BUCKET_BITS):
        boundaries = Lookup(pending_df, ["source_key", "prefix"])
        if boundaries.is_empty:
            break
        draws_df = draws_df.withColumn("prefix", shiftright("draw", shift))
        if shift < DRAW_BITS:
            draws_df = checkpoint(boundaries.matching(draws_df, spread_by="draw"))
        refined_df = checkpoint(
            boundaries.join_to(
                _build_histogram(draws_df, shift - BUCKET_BITS), spread_by=None
            )
            .withColumn("wanted", remaining - col("before"))
            .where((remaining > 0) & (remaining <= col("size")))
        )
        round_up = (remaining * 2 >= col("size")).cast("int")
        threshold = (col("first_draw") + round_up).alias("threshold")
        resolved_dfs.append(refined_df.where("single").select(*plan_cols, threshold))
        pending_df = refined_df.where("not single").selectExpr(
            *plan_cols, "bucket AS prefix", "wanted"
        )
    return reduce(DataFrame.unionByName, resolved_dfs)


def _build_histogram(draws_df: DataFrame, shift: int) -> DataFrame:
    """Return each ``bucket`` of a prefix with its ``size`` and the total size ``before`` it."""
    cumulative_window = Window.partitionBy("source_key", "prefix").orderBy("bucket")
    return (
        draws_df.groupBy(
            "source_key", "prefix", shiftright("draw", shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("first_draw"),
            (F.min("draw") == F.max("draw")).alias("single"),
        )
        .withColumn("before", F.sum("size").over(cumulative_window) - col("size"))
    )
