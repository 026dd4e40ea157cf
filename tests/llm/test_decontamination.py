"""Test the positional index and contamination report against linear scans of the token lists."""

import pytest
from pyspark.sql.functions import col

from tenorwise.llm.decontamination import drop_contaminated, find_contamination
from tenorwise.llm.frames import DOCUMENT_KEY_COLUMNS
from tenorwise.llm.phrase_index import PhraseIndex, tokenize_terms
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)


def test_tokenizer_lowercases_only_ascii_letters(spark):
    docs = documents(spark, [(1, "It's ÉCOLE_42—İK,\tx"), (2, None)])
    actual = [terms for (terms,) in docs.select(tokenize_terms(col("text"))).collect()]
    assert actual == [["it", "s", "École", "42—İk", "x"], []]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_linear_scan(spark_without_broadcast, tmp_path, slop):
    spark = spark_without_broadcast
    index_path = str(tmp_path / "index")
    texts = [words(seed, 60, vocabulary=6) for seed in range(12)]
    phrases = [words(seed, seed % 5 + 1, vocabulary=7) for seed in range(100, 115)]
    PhraseIndex.build(
        documents(spark, [(n, " ".join(t)) for n, t in enumerate(texts)]), index_path
    )
    index = PhraseIndex.open(spark, index_path)
    queries_df = spark.createDataFrame(
        enumerate([*phrases, []]), "phrase_id long, terms array<string>"
    )
    matches_df = index.search(queries_df, slop).join(
        index.documents, DOCUMENT_KEY_COLUMNS
    )

    expected = []
    for phrase_id, phrase in enumerate(phrases):
        rarest_term = min(phrase, key=sum(texts, []).count)
        for doc_id, text in enumerate(texts):
            positions = {
                term: [n for n, word in enumerate(text) if word == term]
                for term in phrase
            }
            for start in (
                pos - phrase.index(rarest_term) for pos in positions[rarest_term]
            ):
                distances = [
                    min(
                        (abs(pos - start - offset) for pos in positions[term]),
                        default=99,
                    )
                    for offset, term in enumerate(phrase)
                ]
                expected += [(doc_id, phrase_id, start, sum(distances))] * (
                    max(distances) <= slop
                )
    actual = matches_df.select("doc_id", "phrase_id", "start", "distance").collect()
    assert sorted(map(tuple, actual)) == sorted(expected) != []


def test_report_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    null_id_item = generate_text(2, 13)
    items = [
        (10, item),
        (9, item),
        (9, item),
        (3, "Short one"),
        (None, null_id_item),
        (4, None),
        (5, "?"),
    ]
    cases = {
        (1, f"before {item.upper()} between short, ONE"): (
            24,
            22,
            ["10", "3", "9"],
            True,
        ),
        (2, f"{generate_text(3, 380)} {item}"): (400, 20, ["10", "9"], True),
        (3, f"{generate_text(3, 381)} {item}"): (401, 20, ["10", "9"], False),
        (4, generate_text(1, 12)): (12, 0, [], False),
        (4, null_id_item): (13, 13, [], True),
        (None, f"{generate_text(4, 100_000)} {null_id_item}"): (100_013, 13, [], False),
        (5, None): (0, 0, [], False),
        (6, ""): (0, 0, [], False),
    }
    docs = with_conflicting_columns(
        documents(spark, [*cases, (4, null_id_item)]), "term", "position"
    )
    report = find_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string")
    )

    actual = report.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    expected = [(key[0], *cases[key]) for key in [*cases, (4, null_id_item)]]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert report.where("doc_id = 1").first().spans == [(1, 21), (22, 24)]
    clean_rows = drop_contaminated(docs, report).collect()
    assert {row[:2] for row in clean_rows} == {
        key for key, (*_, contaminated) in cases.items() if not contaminated
    }
    assert preserves_conflicting_columns(clean_rows)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_contamination(documents(spark, []), items).collect() == []
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), items.limit(0)
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_quote_with_one_inserted_word_is_near_match(spark):
    item = words(1, 13)
    texts = [item, [*item[:6], "very", *item[6:]], [*item[:6], "so", "very", *item[6:]]]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    report = find_contamination(docs, items, slop=1).select(
        "doc_id", "n_hit", "n_near_matches"
    )
    assert sorted(report.collect()) == [(0, 13, 0), (1, 0, 1), (2, 0, 0)]


def test_rare_term_lookup_skips_posting_lists_of_common_terms(spark):
    index = PhraseIndex.build(
        documents(spark, [(1, f"{generate_text(0, 400_000, vocabulary=50)} rare")])
    )
    rare_postings = index.lists_of(index.dictionary.where("count = 1"))
    assert [row.position for row in rare_postings.collect()] == [400_000]
    scan = rare_postings._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000
