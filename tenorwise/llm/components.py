"""Connected components of a distributed graph, by repeated contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint, checkpoint_measured

ITERATIONS_PER_ORDERING = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative node as its ``component``.

    Each iteration relabels every node with the first of itself and its neighbours in a random
    ordering, then drops self-loops. Even a long chain shrinks by a constant factor with each new
    ordering (Bögeholz, Brand and Todor, 2020). An ordering is reused for a few iterations, which
    collapses stars of any size. Neighbours are aggregated map-side, so nodes may have any degree.
    """
    edges = edges.select("a", "b")
    labels = None
    for iteration in count():
        endpoints = array("a", "b")
        incident_edges = edges.select(explode(endpoints).alias("node"), "a", "b")
        neighbours = incident_edges.select("node", explode(endpoints).alias("near"))
        priority = xxhash64("near", lit(iteration // ITERATIONS_PER_ORDERING))
        node_mapping = Lookup(
            neighbours.groupBy("node").agg(min_by("near", priority).alias("to")),
            ["node"],
        )
        if labels is None:
            labels = node_mapping.rows.toDF("member", "component")
        else:
            labels = checkpoint(
                _relabel_nodes(labels, "component", node_mapping, labels)
            )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", node_mapping, edges), "b", node_mapping, edges
        ).where("a != b")
        edges, metrics = checkpoint_measured(contracted.distinct(), links=F.count("*"))
        if not metrics["links"]:
            return labels.select(col("member").alias("node"), "component")


def _relabel_nodes(
    df: DataFrame, node_col: str, node_mapping: Lookup, count_on: DataFrame
) -> DataFrame:
    """Relabel ``node_col`` using ``node_mapping``. Nodes without edges keep their label."""
    fact_df, count_df = (
        table.withColumnRenamed(node_col, "node") for table in (df, count_on)
    )
    (other_col,) = (name for name in df.columns if name != node_col)
    joined = node_mapping.join_to(fact_df, other_col, "left", count_on=count_df)
    return joined.select(other_col, coalesce("to", "node").alias(node_col))
