"""Extract article text from web pages using wrappers inferred per host and template.

Inference uses every page. Each task first pre-aggregates its pages to one pattern per host and
shape. The patterns are then generalised in a tree aggregation with fixed fan-in, so a skewed host
with a third of all pages is spread over many tasks, and its wrappers do not depend on the input
partitioning.
"""

import functools
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    length,
    lit,
    split,
    when,
)

from tenorwise.llm.article_slots import extract_article_text
from tenorwise.llm.batches import Batches, iter_text_strings
from tenorwise.llm.frames import pack_row, unpack_row, materialize
from tenorwise.llm.html_blocks import parse_page
from tenorwise.llm.shipping import BoundedCache
from tenorwise.llm.site_lines import extract_host
from tenorwise.llm.templates import FoldedPage
from tenorwise.llm.wrappers import Pattern, generalise
from tenorwise.plans.joins import Lookup
from tenorwise.sources.schemas import column_names

# Maximum number of patterns per template after each level of the tree aggregation.
TREE_WIDTHS = (1024, 32, 1)

# If a host's wrappers total at most this size, all of them are joined to each of its pages. This
# avoids computing the page's template keys first, and does not affect the extracted text.
BUNDLE_BYTES = 16 << 10

WRAPPER_CACHE_SIZE = 256

_PATTERNS_SCHEMA = (
    "host string, template string, shape long, wrapper string, is_of_one_page boolean"
)
_PATTERNS_PER_BATCH = 1000
_WRAPPER_CACHE = BoundedCache(
    lambda wrapper_json: Pattern.from_json(wrapper_json), WRAPPER_CACHE_SIZE
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON ``wrapper`` per ``host`` (from ``url``) and ``template`` (from ``html``).

    Templates are described in :mod:`tenorwise.llm.templates`, and ``Pattern.from_json``
    deserializes a wrapper. Pages without a host or HTML are skipped, as are templates that occur
    only in a single page and its duplicates.
    """
    valid_df = pages.select(extract_host(col("url")).alias("host"), "html").dropna()
    patterns_df = valid_df.where(col("html") != "").mapInArrow(
        _extract_page_patterns, _PATTERNS_SCHEMA
    )
    for width in TREE_WIDTHS:
        patterns_df = (
            patterns_df.withColumn("branch", col("shape") % width)
            .repartition("host", "template", "branch")
            .sortWithinPartitions("host", "template", "branch", "shape")
            .mapInArrow(_generalise_branches, _PATTERNS_SCHEMA)
        )
    return patterns_df.where(~col("is_of_one_page")).select(
        "host", "template", "wrapper"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's article ``text``, including the headline, and its length ``n_chars``.

    Each page is aligned with the wrappers of its templates, and the blocks in the article slots are
    joined with single spaces. Menus, headers, footers, sidebars, notices, ads, forms and comments
    fall into other slots. If two regions tie as the article, the first is chosen. A host may use
    any number of templates, and markup that matches no wrapper is classified from the page alone.

    Null or empty ``html`` yields an empty text. A page whose ``url`` is null or has no known host
    serves as its own wrapper. Duplicate rows count as pages, and each gets its text. Pages are
    parsed in full, in time and memory linear in their length, regardless of tree width or depth.

    Args:
        wrappers: the output of :func:`infer_wrappers`. Inferred from ``pages`` by default.
    """

    @arrow_udf("string")
    def extract_articles(html: pa.Array, bundles: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    _extract_article,
                    iter_text_strings(html),
                    iter_text_strings(bundles),
                )
            ),
            pa.string(),
        )

    packed_df = pack_row(pages, extract_host(col("url")).alias("host"), "url")
    joined_df = _with_wrappers(
        packed_df, materialize(infer_wrappers(pages) if wrappers is None else wrappers)
    )
    extracted_df = joined_df.select(
        "row", extract_articles("row.html", "bundle").alias("text")
    )
    return unpack_row(
        extracted_df, text=col("text"), n_chars=length("text").cast("long")
    )


def _with_wrappers(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add a ``bundle`` column with the wrappers for each page's templates, one per line."""

    @arrow_udf("string")
    def extract_template_keys(html: pa.Array) -> pa.Array:
        page_keys = (
            FoldedPage(parse_page(page)).keys if page else ()
            for page in iter_text_strings(html)
        )
        return pa.array(map(" ".join, page_keys), pa.string())

    host_sizes_df = wrappers.groupBy("host").agg(F.sum(length("wrapper")).alias("size"))
    large_hosts = Lookup(host_sizes_df.where(col("size") > BUNDLE_BYTES), ["host"])
    keyed_pages_df, keyed_wrappers_df = (
        df.withColumn("keys", lit("")) for df in (rows, wrappers)
    )
    if not large_hosts.is_empty:
        large_host_html = when(col("size").isNotNull(), col("row.html"))
        keyed_pages_df = materialize(
            large_hosts.join_to(rows, "url", "left").withColumn(
                "keys", extract_template_keys(large_host_html)
            )
        )
        distinct_keys_df = keyed_pages_df.select("host", "keys").distinct()
        templates_df = distinct_keys_df.withColumn(
            "template", explode(split("keys", " "))
        )
        matched_df = Lookup(wrappers, ["host", "template"]).join_to(
            materialize(templates_df), "keys"
        )
        keyed_wrappers_df = large_hosts.join_to(
            keyed_wrappers_df, "template", "left_anti"
        ).unionByName(matched_df)

    wrapper_lines = collect_list(concat_ws(" ", "template", "wrapper"))
    bundles_df = keyed_wrappers_df.groupBy("host", "keys").agg(
        array_join(wrapper_lines, "\n").alias("bundle")
    )
    return Lookup(bundles_df, ["host", "keys"]).join_to(
        keyed_pages_df, spread_by="url", how="left"
    )


def _extract_article(html: str, bundle: str) -> str:
    folded_page = FoldedPage(parse_page(html))
    json_by_key = dict(line.split(" ", 1) for line in bundle.splitlines())
    return extract_article_text(
        folded_page,
        {
            k: _WRAPPER_CACHE[json_by_key[k]]
            for k in folded_page.keys
            if k in json_by_key
        },
    )


def _extract_page_patterns(batches: Batches) -> Iterator[pa.RecordBatch]:
    pages = (
        zip(iter_text_strings(batch["host"]), iter_text_strings(batch["html"]))
        for batch in batches
    )
    for chunk in batched(chain.from_iterable(pages), _PATTERNS_PER_BATCH):
        patterns: dict[tuple[str, tuple[str, ...], int], Pattern] = {}
        for host, html in chunk:
            for templates, pattern in FoldedPage(parse_page(html)).patterns().items():
                key = host, templates, pattern.shape()
                patterns[key] = (
                    generalise(patterns[key], pattern) if key in patterns else pattern
                )
        yield from _stored(
            ((host, template, shape), pattern)
            for (host, templates, shape), pattern in patterns.items()
            for template in templates
        )


def _generalise_branches(batches: Batches) -> Iterator[pa.RecordBatch]:
    def merge_patterns(branch_rows: Iterable[dict]) -> Pattern:
        shape_patterns = (
            functools.reduce(
                generalise, (Pattern.from_json(row["wrapper"]) for row in shape_rows)
            )
            for _, shape_rows in groupby(branch_rows, itemgetter("shape"))
        )
        return functools.reduce(generalise, shape_patterns)

    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    branches = groupby(rows, itemgetter("host", "template", "branch"))
    yield from _stored(
        (key, merge_patterns(branch_rows)) for key, branch_rows in branches
    )


def _stored(
    patterns: Iterable[tuple[tuple[str, str, int], Pattern]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (*key, pattern.to_json(), pattern.is_of_one_page) for key, pattern in patterns
    )
    for chunk in batched(rows, _PATTERNS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), column_names(_PATTERNS_SCHEMA)
        )
