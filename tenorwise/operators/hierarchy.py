"""Roll-up aggregation over a portfolio hierarchy of any depth, including cycles."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, count_if, expr, lit

from tenorwise.functions.numbers import sum_columns
from tenorwise.operators.positions import PORTFOLIO_KEY
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint
from tenorwise.sources.folders import materialize_to_parquet

# Remove leaves while they are at least this fraction of the remaining nodes, so each pass shrinks.
MIN_LEAF_SHARE = 0.4


class Hierarchy:
    """The parent-child graph of portfolios. A family is a portfolio and all its descendants.

    Most portfolios are leaves, or become leaves once their children are removed. These are
    aggregated into their parents one tier at a time and excluded from later passes.

    The remaining long chains and cycles are resolved by pointer jumping. Each pass doubles the
    distance, so a million edges take about twenty passes of one row per portfolio. Values propagate
    along those jumps without building ancestor lists. Edges to unlisted portfolios are ignored.
    """

    def __init__(self, portfolios: DataFrame):
        self._listed = portfolios.select(*PORTFOLIO_KEY)
        self._tiers: list[Lookup] = []
        edges = _flag_leaves(
            portfolios.selectExpr(*PORTFOLIO_KEY, "parent_id AS ancestor")
        )
        while MIN_LEAF_SHARE <= edges.metrics["leaf_share"] < 1:
            self._tiers.append(edges.narrowed("ancestor", "is_leaf"))
            edges = _flag_leaves(edges.rows.where("NOT is_leaf"))
        self._trunk = edges.narrowed()
        self._jumps: list[Lookup] = []
        # Once the ancestor count stops decreasing, all chains are resolved and only cycles remain.
        while True:
            prev_ancestor_count = edges.metrics.get("ancestors")
            edges = _double_ancestor_distance(edges)
            if (
                edges.metrics["ancestors"] in (0, prev_ancestor_count)
                and not edges.metrics["unsettled"]
            ):
                break
            self._jumps.append(edges.narrowed("reached", where="reached IS NOT NULL"))
        self._loop_size = edges.metrics["ancestors"]
        self._jumps = [
            jump for jump in self._jumps if jump.metrics["ancestors"] > self._loop_size
        ]
        self._in_loops = edges.narrowed("lowest", where="is_ancestor")
        self._ends = edges.rows.selectExpr(
            "portfolio_id AS member_id", "ancestor AS portfolio_id"
        )

    def roll_up(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Sequence[Column],
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Aggregate ``df`` over each family, counting every member once, and add ``in_loop``.

        Args:
            df: at most one row per combination of ``portfolio_id`` and the additional ``keys``.
            aggregates: sums, minima or maxima, each aliased to the name of its input column.
            prune: drops partial aggregates that cannot affect their portfolio or its ancestors.
        """
        value_cols = [name for name in df.columns if name != "portfolio_id"]

        def aggregate_by(source_df: DataFrame, target_id_sql: str) -> DataFrame:
            rekeyed = source_df.selectExpr(
                f"{target_id_sql} AS portfolio_id", *value_cols
            )
            return prune(rekeyed.groupBy("portfolio_id", *keys).agg(*aggregates))

        leaf_results = []
        for tier in self._tiers:
            joined = materialize_to_parquet(tier.join_to(df, None))
            leaves = joined.where("is_leaf")
            leaf_results.append(
                leaves.selectExpr(*PORTFOLIO_KEY, *value_cols, "false AS in_loop")
            )
            df = aggregate_by(joined, "if(is_leaf, ancestor, portfolio_id)")
        trunk_result = self._climb(checkpoint(self._trunk.matching(df)), aggregate_by)
        return reduce(DataFrame.unionByName, leaf_results, trunk_result)

    def _climb(
        self, trunk_df: DataFrame, aggregate_by: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        """Roll up the chains and cycles. ``trunk_df`` already includes the totals of all leaf tiers."""
        families = trunk_df
        for jump in self._jumps:
            target_ids_sql = "explode(array_compact(array(portfolio_id, reached)))"
            families = aggregate_by(
                jump.join_to(families, None, "left"), target_ids_sql
            )
        families = families.withColumn("in_loop", lit(False))
        if not self._loop_size:
            return families

        # Members of a cycle would double-count each other, so they share one family aggregate.
        cycle_membership = self._in_loops.join_to(self._ends, "member_id")
        cycle_inputs = trunk_df.join(
            cycle_membership.selectExpr("member_id AS portfolio_id", "lowest"),
            "portfolio_id",
        )
        cycle_totals = aggregate_by(cycle_inputs, "lowest").withColumnRenamed(
            "portfolio_id", "lowest"
        )
        cyclic_families = Lookup(cycle_totals, ["lowest"]).join_to(
            self._in_loops.rows, "portfolio_id"
        )
        acyclic_families = self._in_loops.join_to(families, None, "left_anti")
        return acyclic_families.unionByName(
            cyclic_families.drop("lowest").withColumn("in_loop", lit(True))
        )

    def family_totals(self, holdings: DataFrame) -> DataFrame:
        """Return each listed portfolio's family ``portfolio_count`` and sums of ``holdings``."""
        sum_cols = [
            "portfolio_count",
            *(name for name in holdings.columns if name != "portfolio_id"),
        ]
        listed = self._listed.selectExpr("portfolio_id", "1L AS portfolio_count")
        portfolio_totals = listed.join(holdings, "portfolio_id", "left").fillna(
            0, sum_cols
        )
        portfolio_totals = portfolio_totals.groupBy("portfolio_id").agg(
            *sum_columns(*sum_cols)
        )
        return self.roll_up(portfolio_totals, [], sum_columns(*sum_cols)).select(
            "portfolio_id", "in_loop", *sum_cols
        )


def _flag_leaves(edges: DataFrame) -> Lookup:
    """Return each portfolio in ``edges`` with its ``ancestor``, and ``is_leaf`` if it is childless."""
    endpoints_sql = "stack(2, portfolio_id, ancestor, true, ancestor, NULL, false)"
    flagged = (
        edges.selectExpr(f"{endpoints_sql} AS (portfolio_id, ancestor, is_own)")
        .where("portfolio_id IS NOT NULL")
        .groupBy("portfolio_id")
        .agg(
            F.max("ancestor").alias("ancestor"),
            bool_or("is_own").alias("is_listed"),
            bool_and("is_own").alias("is_leaf"),
        )
        .where("is_listed")
        .selectExpr(*PORTFOLIO_KEY, "ancestor", "portfolio_id AS lowest", "is_leaf")
    )
    return Lookup(
        flagged, PORTFOLIO_KEY, leaf_share=expr("coalesce(avg(int(is_leaf)), 0)")
    )


def _double_ancestor_distance(edges: Lookup) -> Lookup:
    """Run one pointer-jumping pass, replacing each ``ancestor`` with the one twice as far up.

    If the previous ancestor is listed, it is kept as ``reached`` and its own row is flagged
    ``is_ancestor``. ``lowest`` is the minimum id along the path, and ``relabelled`` is true if the
    next path segment has a different minimum. All members of a cycle converge on one ``lowest``.
    """
    descendants = edges.rows.selectExpr(
        "portfolio_id AS member_id", "ancestor AS portfolio_id", "lowest AS own_lowest"
    )
    reached_sql = "if(lowest IS NULL, NULL, portfolio_id)"
    columns = ("reached", "ancestor", "lowest", "relabelled", "is_ancestor")
    member_row_sql = f"member_id, {reached_sql}, ancestor, least(own_lowest, lowest), own_lowest <> lowest, false"
    ancestor_row_sql = f"{reached_sql}, NULL, NULL, NULL, NULL, true"
    doubled_edges = materialize_to_parquet(
        edges.narrowed("ancestor", "lowest")
        .join_to(descendants, "member_id", "left")
        .selectExpr(
            f"stack(2, {member_row_sql}, {ancestor_row_sql}) AS (portfolio_id, {', '.join(columns)})"
        )
        .where("portfolio_id IS NOT NULL")
        .groupBy("portfolio_id")
        .agg(*[F.max(name).alias(name) for name in columns])
    )
    unconverged_count = expr("count_if(is_ancestor AND relabelled)")
    return Lookup(
        doubled_edges,
        PORTFOLIO_KEY,
        ancestors=count_if("is_ancestor"),
        unsettled=unconverged_count,
    )
