"""Tests for the backtracking BPE encoder and decoding, using SentencePiece as the reference."""

import hashlib
import os
import struct
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from tenorwise.llm import backtracking, piece_encoding, queries
from tenorwise.llm.backtracking import BacktrackingEncoder
from tenorwise.llm.piece_encoding import decode_ids, encode_texts
from tenorwise.llm.piece_model import PieceType, PieceModel, decode_utf8
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_language_text,
    with_conflicting_columns,
)

THOROUGH_SETTINGS = settings(deadline=None, max_examples=400, derandomize=True)

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r▁.,=-_*/0a\x00é中🙂�",
        "  ",
        " " * 15,
        "the",
        "ing",
        " of",
        "ab",
        "<s>",
        "<0x41>",
    ]
)


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], piece_encoding.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def model(content):
    return PieceModel.parse(content)


@pytest.fixture(scope="module")
def encoder(model):
    return BacktrackingEncoder(model)


def encode_and_check(encoder: BacktrackingEncoder, *texts: str) -> list[list[int]]:
    """Return the token IDs of ``texts``, asserting that batched and per-word encoding agree."""
    results = []
    for word_threshold in (1, 3, 10**9):
        with patch.object(backtracking, "FEW_WORDS", word_threshold):
            results.append(encoder.encode(texts).to_pylist())
    assert results[0] == results[1] == results[2]
    return results[0]


def build_model_bytes(
    scores: dict[str, int], prefix=True, collapse_whitespace=False, algorithm=2
) -> bytes:
    """Serialize a synthetic model without byte fallback in the ``.model`` file format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(
        text: str, score: int, piece_type: PieceType = PieceType.NORMAL
    ) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    pieces = encode_piece("<unk>", 0, PieceType.UNKNOWN) + b"".join(
        map(encode_piece, scores, scores.values())
    )
    return (
        pieces
        + encode_field(2, bytes([24, algorithm]))
        + encode_field(3, bytes([24, prefix, 32, collapse_whitespace]))
    )


@THOROUGH_SETTINGS
@given(st.lists(FRAGMENTS | st.text(max_size=4), max_size=40).map("".join))
def test_encoding_matches_sentencepiece(encoder, library, text):
    assert encode_and_check(encoder, text, text[1:]) == library.encode([text, text[1:]])


@THOROUGH_SETTINGS
@given(st.binary(max_size=12))
def test_encoding_invalid_utf8_matches_sentencepiece(encoder, library, raw_bytes):
    assert encode_and_check(encoder, decode_utf8(raw_bytes)) == [
        library.encode(raw_bytes)
    ]


@pytest.mark.parametrize("character", " =-a.\n")
def test_repeated_characters_break_ties_by_leftmost_merge(encoder, library, character):
    texts = [
        f"{affix}{character * count}{affix}"
        for count in range(70)
        for affix in ("", "the")
    ]
    assert encode_and_check(encoder, *texts) == library.encode(texts)


@THOROUGH_SETTINGS
@given(
    st.lists(st.integers(0, 270) | st.sampled_from([1, 198, 172, 28705]), max_size=8)
)
def test_decoding_matches_sentencepiece(model, library, ids):
    assert model.decode(np.array(ids, int)) == library.decode(ids)


@THOROUGH_SETTINGS
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-4, 0), max_size=25
    ),
    st.booleans(),
    st.booleans(),
    st.lists(st.text("aabb ▁?", max_size=30), min_size=5, max_size=5),
)
def test_random_vocabularies_and_options_match_sentencepiece(
    merges, prefix, collapse_whitespace, texts
):
    model_bytes = build_model_bytes(
        dict.fromkeys("ab▁", -9) | merges, prefix, collapse_whitespace
    )
    reference = SentencePieceProcessor(model_proto=model_bytes)
    parsed = PieceModel.parse(model_bytes)
    encoded = encode_and_check(BacktrackingEncoder(parsed), *texts)
    assert encoded == reference.encode(texts)
    assert [parsed.decode(np.array(ids)) for ids in encoded] == list(
        map(reference.decode, encoded)
    )


def test_backtracks_when_longest_match_has_no_valid_continuation():
    model_bytes = build_model_bytes(
        {"a": -9, "b": -9, "c": -9, "bc": -1, "ab": -2}, prefix=False
    )
    assert encode_and_check(
        BacktrackingEncoder(PieceModel.parse(model_bytes)), "abcab"
    ) == [[1, 4, 5]]


def test_full_cache_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(backtracking, "CACHED_PAIRS", 3)
    text = generate_language_text("etaoin", 0, 500)
    assert encode_and_check(BacktrackingEncoder(model), text) == [library.encode(text)]


def test_rejects_non_bpe_model_before_running_tasks(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(build_model_bytes({"a": 0}, algorithm=1))
    with pytest.raises(ValueError, match="other than BPE"):
        encode_texts(documents(spark, []), tmp_path / "unigram.model")


def test_edge_case_rows(spark, library):
    long_word = generate_language_text("etaoinsh", 1, 60_000).replace(" ", "")
    texts = [
        None,
        "",
        " ",
        "▁",
        "same",
        "same",
        long_word,
        " " * 50_000,
        generate_language_text("aeiou", 2, 50_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids"
    )
    actual = decode_ids(encode_texts(docs)).collect()
    assert [row.text for row in actual] == texts and preserves_conflicting_columns(
        actual
    )
    for row in actual:
        ids = library.encode(row.text or "")
        assert (row.ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            library.decode(ids),
        )
    assert decode_ids(encode_texts(documents(spark, []))).collect() == []


def test_null_and_out_of_range_ids_decode_as_unknown(spark, library):
    ids_df = spark.createDataFrame(
        [(None,), ([264, None, -1, 2**40],)], "ids array<long>"
    )
    decoded = [row.decoded for row in decode_ids(ids_df).collect()]
    assert decoded == ["", library.decode([264, 0, 0, 0])]


def test_round_trip_digests_match_sentencepiece(sample, library, capsys):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    result = queries.piece_round_trip(sample.spark, sample.tables.folder)
    docs = queries.read_table(sample.spark, sample.tables.folder, "documents")
    encoded = [
        (doc_id, library.encode(text))
        for doc_id, text in docs.select("doc_id", coalesce("text", lit(""))).collect()
    ]
    assert sorted(result.collect()) == sorted(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    )
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("encode(") == 1 and "Exchange" not in plan
