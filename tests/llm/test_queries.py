"""Tests for the corpus queries on the sample tables, using reference SQL or invariants."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

from tenorwise.llm import queries, statements


@pytest.fixture(scope="module")
def sql(sample):
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "embeddings", "benchmark", "pages"):
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{sample.tables.folder}/{name}.parquet'"
        )
    return connection.sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.boilerplate_free_texts, statements.BOILERPLATE_FREE_TEXTS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.top_collocations, statements.TOP_COLLOCATIONS_SQL),
    ],
    ids=["vectors", "overlap", "boilerplate", "passages", "collocations"],
)
def test_query_matches_reference_sql(sample, sql, query, statement):
    result = query(sample.spark, sample.tables.folder)
    expected = sql(statement)
    assert result.columns == expected.columns
    assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())


def test_shards_contain_each_document_exactly_once(sample, sql):
    rows = queries.stratified_shards(sample.spark, sample.tables.folder).collect()
    texts = sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    counts = Counter(row.shard for row in rows)
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_language_prediction_is_accurate_on_held_out_documents(sample, sql):
    labels = dict(sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.predicted_languages(sample.spark, sample.tables.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) / len(is_correct) > 0.99


def test_extracted_text_matches_article_element(sample, sql):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = sql("SELECT page_id, html FROM pages").fetchall()
    rows = queries.page_articles(sample.spark, sample.tables.folder).collect()
    assert {row.page_id: row.text for row in rows} == {
        page_id: extract_article(page) for page_id, page in pages
    }
    assert all(row.n_chars == len(row.text) for row in rows)


def test_source_mix_targets_sum_to_corpus_size(sample):
    mix = queries.source_mix(sample.spark, sample.tables.folder).toPandas()
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert (sources.target / sources.target.iloc[0]).round(9).tolist()[:6] == [
        1,
        2,
        3,
        1,
        2,
        3,
    ]
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_exact_duplicates_share_class_id(sample, sql):
    rows = queries.near_duplicate_documents(
        sample.spark, sample.tables.folder
    ).collect()
    class_ids = {row.doc_id: row.class_id for row in rows}
    text_groups = sql("SELECT list(doc_id) FROM documents GROUP BY text").fetchall()
    assert all(
        len({class_ids[doc_id] for doc_id in ids}) == 1 for (ids,) in text_groups
    )
    assert 0.9 * len(text_groups) < len(set(class_ids.values())) < len(text_groups)


def test_histogram_counts_every_document(sample, sql):
    rows = queries.token_length_histogram(sample.spark, sample.tables.folder).collect()
    assert sum(row.n_docs for row in rows) == len(
        sql("SELECT doc_id FROM documents").fetchall()
    )
    assert max(row.truncated_tokens for row in rows) == rows[0].total_tokens
