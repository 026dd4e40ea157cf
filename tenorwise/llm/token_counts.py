"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once. Suffix sums over the histogram then give totals, quantiles and the
tokens retained after truncation at any context limit, without another pass over the texts.
"""

import base64
import functools
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path
from typing import Self

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from tenorwise.llm.batches import iter_text_strings
from tenorwise.plans.joins import Lookup
from tenorwise.plans.lineage import checkpoint

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Byte-level BPE pre-tokenization: merges only apply within the pieces that this pattern matches.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PIECE_CACHE_SIZE = 1 << 18
LENGTHS_PER_BLOCK = 1024


def with_token_counts(
    docs: DataFrame, vocabulary: str | Path | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, or 0 if it is null or empty.

    No special tokens are added, and special-token strings in the input are encoded as plain text.

    Args:
        vocabulary: path on the driver to a ``.tiktoken`` rank file, a ``.json`` tokenizer or a
            SentencePiece ``.model``. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    builders = {
        ".tiktoken": _build_tiktoken_counter,
        ".json": _build_huggingface_counter,
        ".model": _build_sentencepiece_counter,
    }
    if path.suffix not in builders:
        raise ValueError(
            f"a vocabulary ends in one of {', '.join(builders)}, unlike {path.name}"
        )
    build_counter = builders[path.suffix]
    content = path.read_bytes()

    @arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = build_counter(content)
        for texts in batches:
            yield pa.array(
                [count_tokens(text) for text in iter_text_strings(texts)], pa.int64()
            )

    return docs.withColumn("n_tokens", encoded_length("text"))


def _build_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    """Build a per-piece token counter, which caches common pieces and handles any text length."""
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    piece_encoder = tiktoken.Encoding(
        "piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    pretokenize = regex.compile(PRETOKENIZER_PATTERN).findall

    @functools.lru_cache(PIECE_CACHE_SIZE)
    def count_piece_tokens(piece: str) -> int:
        return len(piece_encoder.encode_ordinary(piece))

    return lambda text: sum(
        map(count_piece_tokens, pretokenize(text, concurrent=False))
    )


def _build_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(model.encode(text))


@dataclass(frozen=True)
class LengthHistogram:
    """Document counts by exact token length, grouped by the ``by`` columns.

    Attributes:
        rows: one row per group and observed ``n_tokens``. Contains ``n_docs`` of that length,
            ``docs_at_least`` and ``tokens_at_least`` for documents of that length or longer, the
            group's ``total_docs`` and ``total_tokens``, ``quantile`` (the fraction of documents of
            that length or shorter), and ``truncated_tokens`` (the tokens retained if every
            document is truncated to that length).
    """

    rows: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def of(cls, token_counts: DataFrame, by: Sequence[str] = ()) -> Self:
        """Build the ``n_tokens`` histogram from all rows. Null keys form their own group."""
        length = col("n_tokens")
        group_key = struct(lit(0).alias("_all"), *by).alias("group")
        length_counts = checkpoint(
            token_counts.groupBy(group_key, length)
            .agg(count("*").alias("n_docs"), F.sum(length).alias("tokens"))
            .withColumn("block", floor(length / LENGTHS_PER_BLOCK))
        )
        # A row's suffix sum is its block's suffix sum minus the preceding rows within that block.
        group_window = Window.partitionBy("group")
        suffix_window = group_window.orderBy(desc("block"))
        block_sums = length_counts.groupBy("group", "block").agg(
            F.sum(F.sum("n_docs")).over(suffix_window).alias("docs_onward"),
            F.sum(F.sum("tokens")).over(suffix_window).alias("tokens_onward"),
            F.sum(F.sum("n_docs")).over(group_window).alias("total_docs"),
            F.sum(F.sum("tokens")).over(group_window).alias("total_tokens"),
        )
        prefix_window = Window.partitionBy("group", "block").orderBy(length)
        docs_at_least = (
            col("docs_onward") - F.sum("n_docs").over(prefix_window) + col("n_docs")
        )
        tokens_at_least = (
            col("tokens_onward") - F.sum("tokens").over(prefix_window) + col("tokens")
        )
        docs_at_most = col("total_docs") - docs_at_least + col("n_docs")
        joined = Lookup(block_sums, ["group", "block"]).join_to(
            length_counts, spread_by=None
        )
        rows = joined.select(
            *(col("group")[name].alias(name) for name in by),
            length,
            "n_docs",
            docs_at_least.alias("docs_at_least"),
            tokens_at_least.alias("tokens_at_least"),
            "total_docs",
            "total_tokens",
            (docs_at_most / col("total_docs")).alias("quantile"),
            (col("total_tokens") - tokens_at_least + length * docs_at_least).alias(
                "truncated_tokens"
            ),
        )
        return cls(rows, tuple(by))

    def totals(self) -> DataFrame:
        """Return ``total_docs`` and ``total_tokens`` for each group."""
        min_length_rows = self.rows.where(col("docs_at_least") == col("total_docs"))
        return min_length_rows.select(*self.by, "total_docs", "total_tokens")

    def quantiles(self, shares: Sequence[float]) -> DataFrame:
        """Return the exact nearest-rank quantile of ``n_tokens`` for each group and ``share``."""
        decimal_shares = array(*(lit(Decimal(str(share))) for share in shares))
        target_rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
        shorter_docs = col("total_docs") - col("docs_at_least")
        return (
            self.rows.withColumn("share", explode(decimal_shares))
            .where((target_rank - shorter_docs).between(1, col("n_docs")))
            .select(*self.by, col("share").cast("double"), "n_tokens")
        )

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Return ``kept_tokens``, ``lost_tokens`` and ``cut_docs`` for each context ``limit``."""
        limit = col("limit")
        cut_docs, cut_doc_tokens = (
            F.max(when(col("n_tokens") > limit, col(suffix_sum)).otherwise(0))
            for suffix_sum in ("docs_at_least", "tokens_at_least")
        )
        lost_tokens = cut_doc_tokens - limit * cut_docs
        return (
            self.rows.withColumn("limit", explode(lit(list(limits))))
            .groupBy(*self.by, limit)
            .agg(
                (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
                lost_tokens.alias("lost_tokens"),
                cut_docs.alias("cut_docs"),
            )
        )
