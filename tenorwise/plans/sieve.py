"""Bloom filter prefiltering to find the few rows of a large table that match a set of keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, expr, lit

# Maximum 64-bit words in a Bloom filter, which bounds its broadcast size for any number of keys.
FILTER_WORDS = 1 << 19


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` may be in ``lookup_df`` and definite non-matches.

    A broadcast Bloom filter separates them without shuffling ``rows``. False positives increase as
    the filter saturates. Each output reads ``rows`` again.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 12), {FILTER_WORDS})")
    bit_mask = expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int({hash_sql} >> 6 & 63))"
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == bit_mask
    return tuple(
        joined.where(condition).select(rows.columns)
        for condition in (might_match, ~might_match)
    )


def flag_matching_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add boolean column ``name``, indicating whether a row's ``keys`` occur in ``lookup_df``.

    A Bloom filter rules out most non-matching rows, so only candidates are shuffled for an exact
    join. A saturated filter shuffles more rows but gives the same result. Both inputs are read
    twice, so they should be scans.
    """
    candidates, non_matches = split_by_bloom_filter(rows, lookup_df, keys)
    distinct_keys = lookup_df.select(*keys).distinct().withColumn(name, lit(True))
    flagged_candidates = candidates.join(distinct_keys, list(keys), "left")
    flagged_non_matches = non_matches.withColumn(name, lit(False))
    return flagged_non_matches.unionByName(flagged_candidates.fillna(False, [name]))
