"""Test hash-threshold data mixing against a reference that sorts each source by sampling hash."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tenorwise.llm import mixing
from tenorwise.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def weights(spark, weight_by_source):
    return spark.createDataFrame(weight_by_source.items(), "source string, weight int")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "~", "～", "🙂", None]
    docs = documents(spark, [(1, "", source) for source in reversed(sources * 2)])
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == dict(
        zip(sources, [1, 2, 3] * 3)
    )


def test_threshold_samples_match_sorted_reference_and_nest_across_budgets(
    spark_without_broadcast, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 5)
    spark = spark_without_broadcast
    rows = [
        (n, generate_text(n, n % 17), "web" if n % 4 else "books") for n in range(2000)
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, weights(spark, {"web": 1, "books": 1}), budgets=[0.3, 1.0])

    mixes = [
        plan.allocate(docs, budget).select("*", plan.draw) for budget in plan.budgets
    ]
    small_mix, large_mix = (
        mix.toPandas().sort_values("draw", ignore_index=True) for mix in mixes
    )
    assert (small_mix.copies <= large_mix.copies).all()
    for budget, mix in zip(plan.budgets, (small_mix, large_mix)):
        for _, group in mix.groupby("source"):
            assert group.target.tolist() == pytest.approx(
                [budget * mix["size"].sum() / 2] * len(group)
            )
            epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
            in_partial_epoch = group["size"].cumsum() - group["size"] / 2 <= remainder
            assert np.array_equal(
                group.taken, group["size"] * (epochs + in_partial_epoch)
            )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Of 1,000 words, "a" is capped at 30. The excess pushes "b" from 250 past its cap of 300, so "c" gets 670.
    doc_counts = {"a": 1, "b": 10, "c": 89}
    rows = [
        (n, generate_text(n, 10), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, weights(spark, {"a": 1, "b": 1, "c": 2}))
    assert {
        row.source: row.target for row in plan.allocate(docs).collect()
    } == pytest.approx({"a": 30, "b": 300, "c": 670})
    mix = plan.take(docs).collect()
    assert Counter(row.source for row in mix) == {"a": 3, "b": 30, "c": 67}
    assert sorted(mix) == sorted(plan.take(docs.repartition(4)).collect())


def test_edge_case_rows(spark):
    cases = {
        (None, None, None): 0,
        (1, "a b \t c\n", None): 2,
        (2, "", "empty"): 0,
        (3, generate_text(0, 100_000), "unweighted"): 100_000,
    }
    docs = with_conflicting_columns(
        documents(spark, [*cases, *cases]), "size", "copies"
    )
    plan = plan_mix(docs, weights(spark, {None: 1, "empty": 1, "absent": 1}))
    actual = plan.allocate(docs).collect()
    assert len(actual) == 8 and {row[:3]: row.size for row in actual} == cases
    assert {row.doc_id: row.taken for row in actual} == {None: 0, 1: 6, 2: 0, 3: 0}
    assert (
        preserves_conflicting_columns(actual)
        and plan.take(docs).columns == docs.columns
    )


def test_custom_size_column(spark):
    docs = documents(spark, [(n, "", "a") for n in range(100)]).withColumn(
        "n_tokens", lit(5)
    )
    plan = plan_mix(
        docs, weights(spark, {"a": 1}), budgets=[0.25], size=col("n_tokens")
    )
    assert plan.take(docs).count() == 25


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        plan_mix(docs, assign_cyclic_weights(docs, [1])).allocate(docs).collect() == []
    )
