"""Test weighted MinHash deduplication against exact pairwise similarities."""

import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tenorwise.llm import bucket_links, queries, shingle_weights
from tenorwise.llm.components import connected_components
from tenorwise.llm.near_duplicates import drop_near_duplicates, assign_duplicate_classes
from tenorwise.llm.weighted_minhash import compute_weighted_minhash
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)


def apply_random_edits(tokens: list[str], seed: int, n_edits: int) -> list[str]:
    rng, tokens = random.Random(seed), list(tokens)
    for pos in rng.sample(range(0, len(tokens), 10), n_edits):
        tokens[pos] = f"edit{rng.randrange(2)}"
    return tokens


def weighted_shingles(texts: list[list[str]]) -> list[Counter]:
    counts = {
        tuple(text): Counter(zip(*(text[offset:] for offset in range(5))))
        for text in texts
    }
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 1 + math.log1p(math.log(len(counts) / n))
        for shingle, n in doc_freq.items()
    }
    return [
        Counter(
            {s: (1 + math.log(tf)) * idf[s] for s, tf in counts[tuple(text)].items()}
        )
        for text in texts
    ]


def brute_force_clusters(texts: list[list[str]]) -> list[int]:
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(weighted_shingles(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and (a & b).total() >= 0.8 * (a | b).total()
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


@pytest.mark.parametrize("scale", [1.0, 0.8, 0.3])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    features = rng.integers(-(2**63), 2**63, 600)
    a = rng.uniform(0.1, 9, 600)
    b = np.where(np.arange(600) % 2, a, a * scale)
    collisions = compute_weighted_minhash(
        features, a, 4000
    ) == compute_weighted_minhash(features[9:], b[9:], 4000)
    assert collisions.mean() == pytest.approx(b[9:].sum() / a.sum(), abs=0.025)


@pytest.mark.parametrize("block_texts", [256, 3])
def test_clusters_match_brute_force(spark_without_broadcast, monkeypatch, block_texts):
    monkeypatch.setattr(bucket_links, "BLOCK_TEXTS", block_texts)
    monkeypatch.setattr(shingle_weights, "BUCKET_SHINGLES", 20 * block_texts)
    texts = [apply_random_edits(words(0, 150), seed, seed % 7) for seed in range(70)]
    texts += [
        apply_random_edits(words(seed // 2, 100) * 2, seed, seed % 4)
        for seed in range(2, 30)
    ]
    texts += [words(99, 200)[start : start + 100] for start in range(0, 100, 8)]
    docs = documents(
        spark_without_broadcast, [(n, " ".join(t)) for n, t in enumerate(texts)]
    )
    actual = sorted(assign_duplicate_classes(docs).collect())
    expected = brute_force_clusters(texts)
    assert [row.class_id for row in actual] == expected and 20 < len(set(expected)) < 60
    assert all(row.class_size == expected.count(row.class_id) for row in actual)
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in actual)


def cluster_shingle_sets(
    spark, shingle_sets: list[list[int]], buckets: list[list[int]]
) -> list[list[int]]:
    """Cluster shingle sets with unit weights, given the LSH buckets of each set."""
    rows = [
        (n, shingles, [1.0] * len(shingles), float(len(shingles)), 0.0, bucket_ids)
        for n, (shingles, bucket_ids) in enumerate(zip(shingle_sets, buckets))
    ]
    columns = ["text_id", "shingles", "weights", "shared", "private", "buckets"]
    components = sorted(
        bucket_links.find_similar_components(
            spark.createDataFrame(rows, columns), 0.8
        ).collect()
    )
    return sorted(
        [n for n, label in components if label == cluster_id]
        for cluster_id in {label for _, label in components}
    )


def test_large_clusters_in_one_bucket_merge_only_through_similar_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(bucket_links, "BLOCK_TEXTS", 5)
    original_verified = bucket_links._verified
    tile_row_counts = []

    def spy_verified(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verified(tiles, *args)

    monkeypatch.setattr(bucket_links, "_verified", spy_verified)
    # Three groups of 200. Across groups, only the last texts of the first two are similar.
    starts = [0] * 199 + [10] + [30] * 199 + [20] + [-15] * 200
    shingle_sets = [
        [*range(start, start + 100), 1000 + n] for n, start in enumerate(starts)
    ]
    clusters = cluster_shingle_sets(
        spark, shingle_sets, [[9, n // 200] for n in range(600)]
    )
    assert clusters == [list(range(400)), list(range(400, 600))]
    assert tile_row_counts[1] < len(shingle_sets)


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    cases = {
        (1, "Two words"): (1, 4, False),
        (2, "two, WORDS!"): (1, 4, True),
        (None, "Two words"): (1, 4, True),
        (3, ""): (3, 2, False),
        (4, ""): (3, 2, True),
        (5, "?!"): (5, 1, False),
        (6, None): (6, 1, False),
        (7, None): (7, 1, False),
        (8, long_text): (8, 2, False),
        (9, f"{long_text} more"): (8, 2, True),
        (9, "another text under that id"): (9, 1, False),
    }
    docs = with_conflicting_columns(
        documents(spark, [*cases, (1, "Two words")]), "class_id"
    )
    actual = assign_duplicate_classes(docs).collect()
    assert {
        row[:2]: (row.class_id, row.class_size, row.is_duplicate) for row in actual
    } == cases
    assert len(actual) == len(cases) + 1 and preserves_conflicting_columns(actual)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        key for key in cases if not cases[key][2]
    ]


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_tables_without_shingles(spark, rows):
    assert drop_near_duplicates(documents(spark, rows)).count() == len(rows)


def test_connected_components_of_long_chain_and_large_star(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 2000)]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(
        Counter((node < 1000, label) for node, label in components).values()
    ) == [301, 1000]
    assert len({label for _, label in components}) == 2


def test_recall_on_sample_documents(sample):
    docs = queries.read_table(sample.spark, sample.tables.folder, "documents")
    cluster_by_text = {
        row.text: row.class_id for row in assign_duplicate_classes(docs).collect()
    }
    token_pattern = re.compile(rf"[^\s{re.escape(string.punctuation)}]+", re.ASCII)
    tokenized = [token_pattern.findall(text.lower()) for text in cluster_by_text]
    vectors = dict(zip(cluster_by_text, weighted_shingles(tokenized)))
    texts_by_shingle = defaultdict(list)
    for text, vector in vectors.items():
        for shingle in vector:
            texts_by_shingle[shingle].append(text)
    candidate_pairs = {
        pair
        for texts in set(map(tuple, texts_by_shingle.values()))
        for pair in combinations(texts, 2)
    }
    same_cluster = [
        cluster_by_text[a] == cluster_by_text[b]
        for a, b in candidate_pairs
        if (vectors[a] & vectors[b]).total() >= 0.8 * (vectors[a] | vectors[b]).total()
    ]
    assert same_cluster and sum(same_cluster) >= 0.9 * len(same_cluster)
