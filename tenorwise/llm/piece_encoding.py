"""Encode text to SentencePiece token ids, matching that library exactly, and decode ids to text.

Both operations map over Arrow batches without a shuffle. The model is broadcast once.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tenorwise.functions.arrow import to_struct_array, to_vectors
from tenorwise.llm.backtracking import BacktrackingEncoder
from tenorwise.llm.batches import pieces, iter_text_bytes
from tenorwise.llm.frames import pack_row, unpack_row
from tenorwise.llm.piece_model import PieceModel, decode_utf8
from tenorwise.llm.shipping import broadcast_with_code

DEFAULT_MODEL = "piece_bpe_32k.model"

# The model is broadcast, so its size is capped. This allows about two million pieces.
MAX_MODEL_BYTES = 32 << 20


def encode_texts(
    docs: DataFrame, model: str | Path | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``ids`` (without BOS or EOS) and ``n_tokens``.

    A null or empty text yields no tokens. An out-of-vocabulary character falls back to its byte
    ids, or to the unknown id if the model has no byte pieces. An invalid UTF-8 byte is treated as
    U+FFFD, and special token strings are treated as ordinary text. Merges with equal scores are
    applied leftmost first. Time and memory are linear in the text length, even for a single word.

    Args:
        model: path to a BPE ``.model`` file on the driver. Defaults to ``DEFAULT_MODEL`` in
            ``$TOKENIZER_DIR``.
        round_trip: also add the ``decoded`` column of :func:`decode_ids`, without needing a second
            Python worker per task.
    """
    encoder = broadcast_with_code(
        docs.sparkSession, BacktrackingEncoder(_read_model(model))
    )

    @arrow_udf("ids array<int>, n_tokens long" + ", decoded string" * round_trip)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in pieces(pa.record_batch({"text": texts}) for texts in batches):
            ids = encoder.value.encode(
                [decode_utf8(text) for text in iter_text_bytes(chunk["text"])]
            )
            decoded = (
                {"decoded": _decode_batch(encoder.value.model, ids)}
                if round_trip
                else {}
            )
            yield to_struct_array(
                ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), **decoded
            )

    packed_df = pack_row(docs, encode("text").alias("coded"))
    return unpack_row(
        packed_df, **{name: col("coded")[name] for name in encode.returnType.names}
    )


def decode_ids(df: DataFrame, model: str | Path | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, which is empty for null or empty ``ids``.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. An id that is null or
    not in the ``model`` is treated as the unknown id.
    """
    decoder = broadcast_with_code(df.sparkSession, _read_model(model))

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_batch(decoder.value, ids)

    return df.withColumn("decoded", decode("ids"))


def _decode_batch(model: PieceModel, ids: pa.ListArray) -> pa.StringArray:
    return pa.array(map(model.decode, to_vectors(ids)), pa.string(), size=len(ids))


def _read_model(model: str | Path | None) -> PieceModel:
    if model is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a model file, or set TOKENIZER_DIR")
    path = Path(model or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path.name} is larger than {MAX_MODEL_BYTES} bytes")
    return PieceModel.parse(path.read_bytes())
