"""Build TF-IDF vectors of word shingles, with exact document frequencies over all distinct texts.

A shingle that occurs ``tf`` times in a text, and in ``df`` of ``n`` texts, has weight
``(1 + ln tf) * (1 + ln(1 + ln(n / df)))``. The second logarithm dampens the IDF, so that in a text
with a million near-duplicates the shared content is not outweighed by each copy's few edits.

There are about as many shingles as words. They are shuffled as packets of arrays, one per hash
bucket and input chunk, which uses half the disk space of individual rows. The number of buckets
scales with the corpus size.

Each text is shingled once. A shingle found in only one text of a chunk is sent to its bucket with
that text's id, where its document frequency is computed and attached in one step. For any other
shingle, only the chunk's partial count is sent, which avoids hot keys. Its entries are deferred
(kind ``aside``) and joined to their document frequencies in a second, smaller step.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    ceil,
    col,
    get,
    inline,
    pmod,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenorwise.functions.arrow import split_to_list_array
from tenorwise.llm.batches import (
    Batches,
    pieces,
    find_run_starts,
    hash_word_sequences,
    iter_text_strings,
    hash_words,
)
from tenorwise.llm.frames import materialize
from tenorwise.plans.joins import Lookup
from tenorwise.plans.sizing import spread

BUCKET_SHINGLES = 1_500_000

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_BYTES_PER_WORD = 6

# Each packet kind populates only the arrays it needs. A partial count of n texts is encoded as
# the text id -n.
_PACKET_SCHEMA = pa.schema(
    {"kind": pa.string(), "bucket": pa.int64()}
    | {name: pa.list_(pa.int64()) for name in ("texts", "shingles", "df")}
    | {"tf": pa.list_(pa.int32()), "masses": pa.list_(pa.float64())}
)
_VECTORS_SCHEMA = (
    "text_id long, digest binary, shingles array<long>, weights array<double>, shared double,"
    " private double"
)


def count_shingles(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of a text's distinct ``width``-word shingles and their counts.

    Words are lowercased and split on ASCII whitespace and punctuation. A text with at least one
    but fewer than ``width`` words produces a single shingle.
    """
    words = hash_words(text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split())
    width = max(1, min(width, len(words)))
    num_shingles = len(words) - width + 1
    shingles = hash_word_sequences(
        words[offset : offset + num_shingles] for offset in range(width)
    )
    shingles.sort()
    run_starts = find_run_starts(shingles)
    return shingles[run_starts], np.diff(run_starts, append=num_shingles).astype(
        np.int32
    )


def tf_weight(tf: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency factor of a shingle's weight."""
    return 1 + np.log(tf)


def idf_weight(df: np.ndarray | int, texts: int) -> np.ndarray:
    """Return the dampened inverse document frequency factor of a shingle's weight."""
    return 1 + np.log1p(np.log(texts / df))


def build_shingle_vectors(texts: DataFrame, width: int, min_shared: float) -> DataFrame:
    """Build vectors for texts that share at least ``min_shared`` of their weight with other texts.

    The remaining texts cannot reach a weighted Jaccard similarity of ``min_shared`` with any text.

    Args:
        texts: materialized distinct texts, with ``text_id``, ``digest``, ``text`` and ``bytes``.

    Returns:
        ``text_id``, ``digest``, the ``shingles`` that also occur in another text, their ``weights``,
        the sum of those as ``shared``, and the total weight of all other shingles as ``private``.
    """
    count, total_bytes = texts.agg(F.count("*"), F.sum("bytes")).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = (total_bytes or 0) // (_BYTES_PER_WORD * BUCKET_SHINGLES) + parallelism
    schema = from_arrow_schema(_PACKET_SCHEMA)
    kind = col("kind")

    emitted = texts.select("text_id", "text").mapInArrow(
        partial(_emit_shingle_packets, width, buckets), schema
    )
    salted_bucket = pmod(F.hash("bucket", get("texts", 0)), buckets)
    partition_key = when(kind == "counted", col("bucket")).otherwise(salted_bucket)
    keyed = emitted.withColumn("route", partition_key)
    packets = materialize(
        spread(keyed, "route")
        .groupBy("route")
        .applyInArrow(lambda group: _count_document_frequencies(group, buckets), schema)
    )
    cogrouped = _cogroup_by_bucket(packets)
    resolved = materialize(
        cogrouped.applyInArrow(
            lambda deferred, frequencies: _join_document_frequencies(
                deferred, frequencies, buckets
            ),
            schema,
        )
    )
    shared = packets.where(kind == "shared").union(resolved)

    exploded_totals = inline(arrays_zip("texts", "masses"))
    tf_totals = packets.where(kind == "masses").select("bucket", exploded_totals)
    digests = texts.select("text_id", "digest").hint("merge")
    text_stats = tf_totals.toDF("bucket", "text_id", "mass").join(digests, "text_id")
    shared, text_stats = (
        spread(side, "bucket").groupBy("bucket") for side in (shared, text_stats)
    )
    return shared.cogroup(text_stats).applyInArrow(
        lambda entries, texts: _assemble_vectors(entries, texts, count, min_shared),
        _VECTORS_SCHEMA,
    )


def _cogroup_by_bucket(packets: DataFrame) -> PandasCogroupedOps:
    """Cogroup deferred entries with their document frequencies, salting oversized buckets."""
    deferred, frequencies = (
        packets.where(col("kind") == kind) for kind in ("aside", "frequencies")
    )
    num_salts = ceil(F.sum(array_size("texts")) / BUCKET_SHINGLES).alias("salts")
    salt_counts = Lookup(deferred.groupBy("bucket").agg(num_salts), ["bucket"])
    sides = (
        salt_counts.join_to(deferred, None).withColumn(
            "salt", pmod(F.hash(get("texts", 0)), "salts")
        ),
        materialize(salt_counts.join_to(frequencies, None)).selectExpr(
            "*", "explode(sequence(0, salts - 1)) salt"
        ),
    )
    deferred_groups, frequency_groups = (
        spread(side, "bucket", "salt").groupBy("bucket", "salt") for side in sides
    )
    return deferred_groups.cogroup(frequency_groups)


def _build_packets(
    kind: str, by: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.Table:
    """Bucket entries on the keys in ``by`` and build one packet per bucket, preserving order."""
    bucket_ids = (by.view(np.uint64) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    run_starts = find_run_starts(bucket_ids[order])
    sizes = np.diff(run_starts, append=len(order))
    packet_columns = {
        name: split_to_list_array(pa.array(values[order]), sizes)
        for name, values in columns.items()
    }
    packet_columns |= {
        "kind": pa.repeat(kind, len(sizes)),
        "bucket": bucket_ids[order[run_starts]],
    }
    null_columns = {
        field.name: pa.nulls(len(sizes), field.type) for field in _PACKET_SCHEMA
    }
    return pa.table(null_columns | packet_columns, _PACKET_SCHEMA)


def _unpack_columns(packets: pa.Table, *names: str) -> Iterator[np.ndarray]:
    return (pc.list_flatten(packets[name]).to_numpy() for name in names)


def _sum_by_shingle(
    shingles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``weights`` by shingle. Return each entry's total and one entry index per shingle."""
    order = np.argsort(shingles)
    run_starts = find_run_starts(shingles[order])
    totals = np.empty(len(order), np.int64)
    sums = np.add.reduceat(weights[order], run_starts)
    totals[order] = np.repeat(sums, np.diff(run_starts, append=len(order)))
    return totals, order[run_starts]


def _emit_shingle_packets(
    width: int, buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Shingle each chunk; yield entries and partial counts, deferred entries, and TF totals."""
    for chunk in pieces(batches):
        text_ids = chunk["text_id"].to_numpy()
        shingles_by_text, counts_by_text = zip(
            *(count_shingles(t, width) for t in iter_text_strings(chunk["text"]))
        )
        tf_totals = np.array([tf_weight(tf).sum() for tf in counts_by_text])
        texts = np.repeat(text_ids, list(map(len, shingles_by_text)))
        shingles, tf = np.concatenate(shingles_by_text), np.concatenate(counts_by_text)
        partial_counts, unique_idx = _sum_by_shingle(
            shingles, np.ones(len(texts), np.int64)
        )
        entries = {"texts": texts, "shingles": shingles, "tf": tf}
        count_entries = entries | {
            "texts": np.where(partial_counts > 1, -partial_counts, texts)
        }
        packet_specs = ("counted", count_entries, np.sort(unique_idx)), (
            "aside",
            entries,
            partial_counts > 1,
        )
        for kind, columns, selector in packet_specs:
            selected = {name: values[selector] for name, values in columns.items()}
            yield from _build_packets(
                kind, selected["shingles"], buckets, **selected
            ).to_batches()
        yield from _build_packets(
            "masses", text_ids, buckets, texts=text_ids, masses=tf_totals
        ).to_batches()


def _count_document_frequencies(packets: pa.Table, buckets: int) -> pa.Table:
    """Compute one bucket's shared entries, bucketed by text id, and ``df`` for deferred shingles."""
    is_counted = pc.field("kind") == "counted"
    texts, shingles, tf = _unpack_columns(
        packets.filter(is_counted), "texts", "shingles", "tf"
    )
    df, _ = _sum_by_shingle(shingles, np.maximum(-texts, 1))
    deferred_shingles, first_idx = np.unique(shingles[texts < 0], return_index=True)
    entries = {"texts": texts, "shingles": shingles, "tf": tf, "df": df}
    shared = {name: values[(texts >= 0) & (df > 1)] for name, values in entries.items()}
    return pa.concat_tables(
        [
            _build_packets("shared", shared["texts"], buckets, **shared),
            _build_packets(
                "frequencies",
                deferred_shingles,
                buckets,
                shingles=deferred_shingles,
                df=df[texts < 0][first_idx],
            ),
            packets.filter(~is_counted)
            .select(_PACKET_SCHEMA.names)
            .cast(_PACKET_SCHEMA),
        ]
    )


def _join_document_frequencies(
    deferred: pa.Table, frequencies: pa.Table, buckets: int
) -> pa.Table:
    """Join one bucket's ``deferred`` entries to their ``df`` and rebucket them by text id."""
    texts, shingles, tf = _unpack_columns(deferred, "texts", "shingles", "tf")
    lookup_shingles, lookup_df = _unpack_columns(frequencies, "shingles", "df")
    df = lookup_df[np.searchsorted(lookup_shingles, shingles)]
    return _build_packets(
        "shared", texts, buckets, texts=texts, shingles=shingles, tf=tf, df=df
    )


def _assemble_vectors(
    entries: pa.Table, texts: pa.Table, count: int, min_shared: float
) -> pa.Table:
    """Build one bucket's vectors from its shared entries. ``count`` is the total number of texts."""
    text_ids, shingles, tf, df = _unpack_columns(
        entries, "texts", "shingles", "tf", "df"
    )
    tf_weights = tf_weight(tf)
    weights = tf_weights * idf_weight(df, count)
    texts = texts.sort_by("text_id")
    rows = np.searchsorted(texts["text_id"].to_numpy(), text_ids)
    sizes, shared_weight, shared_tf = (
        np.bincount(rows, values, len(texts)) for values in (None, weights, tf_weights)
    )
    private_weight = (texts["mass"].to_numpy() - shared_tf).clip(0) * idf_weight(
        1, count
    )
    eligible = (sizes > 0) & (
        shared_weight >= (shared_weight + private_weight) * min_shared
    )
    entry_idx = np.flatnonzero(eligible[rows])
    entry_idx = entry_idx[np.argsort(rows[entry_idx], kind="stable")]
    return pa.table(
        {
            "text_id": texts["text_id"].filter(eligible),
            "digest": texts["digest"].filter(eligible),
            "shingles": split_to_list_array(
                pa.array(shingles[entry_idx]), sizes[eligible]
            ),
            "weights": split_to_list_array(
                pa.array(weights[entry_idx]), sizes[eligible]
            ),
            "shared": shared_weight[eligible].astype(float),
            "private": private_weight[eligible],
        }
    )
