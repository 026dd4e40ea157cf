"""Removing the lines that a site repeats across its pages, with DataFrame functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tenorwise.llm.frames import (
    pack_row,
    unpack_row,
    materialize,
    materialize_with_cleanup,
)
from tenorwise.plans.joins import Lookup

MAX_RATIO = 0.01
MIN_PAGES = 3

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_WHITESPACE_CHARS = " \t\r\f\v"


def extract_host(url: Column) -> Column:
    """The lower-case host of a URL, without user or port; null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop from ``text`` each line that is on more than ``max_ratio`` of its host's pages.

    A line must also be on ``min_pages`` pages, or a small site would lose everything. Lines end at
    line feeds and are compared without the blanks around them. A line counts once per page, and
    every row is a page, repeated or not and with a text or not. Blank lines stay, and so does a
    line at exactly the ratio. A row without a host, or with a null text, is left as it is.

    Each host's boilerplate is sent to its pages, so texts are shuffled only if all those lists are
    too large to broadcast. A very long text costs one binary search per line.

    Args:
        host: the site of a row, such as ``host_of(col("url"))`` or ``col("source")``.

    Returns:
        ``docs`` with the shortened ``text``, its former ``n_lines`` (0 for null), ``n_dropped``,
        and ``dropped_lines``, which has their numbers from 0.
    """
    if max_ratio <= 0:
        raise ValueError("the boilerplate ratio must be positive")
    pages = pack_row(docs, host.alias("host"), xxhash64("text").alias("text_hash"))
    listed = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_boilerplate_lines(pages, max_ratio, min_pages)
    )
    hosts = Lookup(listed, ["host"], longest=F.max(array_size("boilerplate")))

    def number_if_dropped(line: Column, number: Column) -> Column:
        return when(_is_boilerplate(line, hosts.metrics["longest"] or 1), number)

    dropped = array_compact(transform(_hash_lines(), number_if_dropped))
    marked = hosts.join_to(pages, "text_hash", "left").select(
        "row", _lines().alias("lines"), coalesce(dropped, array()).alias("dropped")
    )
    kept = array_except(sequence(lit(0), array_size("lines") - 1), "dropped")
    return unpack_row(
        marked,
        text=array_join(transform(kept, lambda number: col("lines")[number]), "\n"),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_dropped=array_size("dropped").cast("long"),
        dropped_lines=col("dropped"),
    )


def _lines() -> Column:
    return split(col("row.text"), "\n")


def _hash_lines() -> Column:
    """A hash of each line without its blanks; null for a blank line."""
    bare = transform(_lines(), lambda line: btrim(line, lit(_WHITESPACE_CHARS)))
    return transform(bare, lambda line: when(line != "", xxhash64(line)))


def _is_boilerplate(digest: Column, longest: int) -> Column:
    """A binary search of the sorted array ``boilerplate``, which has at most ``longest`` items."""
    steps = lit([1 << power for power in reversed(range(longest.bit_length()))])

    def advanced(at: Column, step: Column) -> Column:
        return when(get("boilerplate", at + step) <= digest, at + step).otherwise(at)

    return get("boilerplate", aggregate(steps, lit(0), advanced)) == digest


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Per host, the sorted digests of its ``boilerplate`` lines.

    There are fewer than an average page has lines, divided by ``max_ratio``.
    """
    hosted = pages.where(col("host").isNotNull())
    totals = Lookup(
        hosted.groupBy("host").agg(count("*").alias("host_pages")), ["host"]
    )
    lines = explode(array_compact(array_distinct(_hash_lines())))
    repeated = materialize(
        hosted.select("host", lines.alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    return (
        totals.join_to(repeated, spread_by="line")
        .where(col("pages") / col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )
