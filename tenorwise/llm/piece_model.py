"""Parse the vocabulary and options of a SentencePiece model file, and decode token ids to text."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# The symbol that represents a space in a model file.
SPACE_SYMBOL = "▁"

# Protobuf field numbers of the model, piece, trainer spec and normalizer spec messages.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5

_BPE_MODEL_TYPE = 2
_ESCAPED_BYTE_RE = re.compile("[\udc80-\udcff]")


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Merges with a higher ``score`` are applied first."""

    text: str
    score: float = 0.0
    kind: PieceType = PieceType.NORMAL


def decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_RE.sub("�", content.decode(errors="surrogateescape"))


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model. A piece's token id is its index in ``pieces``.

    Attributes:
        dummy_prefix: whether to prepend a space, so the first word is tokenized like any other.
        squeeze_spaces: whether to collapse repeated spaces and strip leading and trailing ones.
    """

    pieces: tuple[Piece, ...]
    dummy_prefix: bool = True
    squeeze_spaces: bool = False
    unknown_surface: str = " ⁇ "

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a ``.model`` file, raising ``ValueError`` if it cannot be applied exactly."""
        fields = list(_iter_protobuf_fields(content))
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = tuple(
            Piece(
                entry[_TEXT].decode(),
                entry.get(_SCORE, 0.0),
                PieceType(entry.get(_KIND, 1)),
            )
            for entry in (
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == _PIECE
            )
        )
        piece_types = {piece.kind for piece in pieces}
        unsupported = {
            "an algorithm other than BPE": trainer.get(_ALGORITHM) != _BPE_MODEL_TYPE,
            "a character map": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "user-defined or unused pieces": piece_types
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
        }
        if violations := [
            feature for feature, is_used in unsupported.items() if is_used
        ]:
            raise ValueError(f"cannot apply a model with {' and '.join(violations)}")
        return cls(
            pieces,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            bool(normalizer.get(_SQUEEZE_SPACES, True)),
            trainer.get(_UNKNOWN_SURFACE, cls.unknown_surface.encode()).decode(),
        )

    def normalized(self, text: str) -> str:
        """Normalize ``text`` for BPE merging, replacing each space symbol with a plain space."""
        if self.squeeze_spaces:
            text = " ".join(filter(None, text.split(" "))).rstrip(f" {SPACE_SYMBOL}")
        prefix = " " if text and self.dummy_prefix else ""
        return prefix + text.replace(SPACE_SYMBOL, " ")

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids``, dropping the first piece's leading space. Control ids produce no text."""
        ids = np.where(
            (ids >= 0) & (ids < len(self.pieces)), ids, self.unknown_id
        ).astype(np.intp)
        is_control = self._kinds[ids] == PieceType.CONTROL
        # Split at control ids so that the bytes on either side are not decoded as one character.
        runs = np.split(ids, np.flatnonzero(is_control)) if is_control.any() else [ids]
        text = "".join(
            decode_utf8(_concat_bytes(self._surfaces.take(run))) for run in runs
        )
        for token_id in (
            ids[~is_control] if self.dummy_prefix or self.squeeze_spaces else ()
        ):
            leading_piece = self.pieces[token_id]
            if (
                leading_piece.kind == PieceType.NORMAL
                and leading_piece.text.startswith(SPACE_SYMBOL)
            ):
                text = text[1:]
            if not (self.squeeze_spaces and leading_piece.text == SPACE_SYMBOL):
                break
        return text

    @cached_property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array([piece.kind for piece in self.pieces], np.int8)

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        def to_surface_bytes(piece: Piece) -> bytes:
            match piece.kind:
                case PieceType.BYTE:
                    return bytes.fromhex(piece.text[3:5])
                case PieceType.UNKNOWN:
                    return self.unknown_surface.encode()
                case PieceType.CONTROL:
                    return b""
            return piece.text.replace(SPACE_SYMBOL, " ").encode()

        return pa.array(map(to_surface_bytes, self.pieces), pa.binary())


def _concat_bytes(values: pa.BinaryArray) -> bytes:
    return bytes(values.buffers()[2] or b"")[: values.total_values_length]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for a protobuf message of varints, floats and byte strings."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while not shift or message[offset - 1] & 0x80:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (2, 5):
            size = read_varint() if wire_type == 2 else 4
            payload, offset = message[offset : offset + size], offset + size
            yield field_number, (
                payload if wire_type == 2 else struct.unpack("<f", payload)[0]
            )
        else:
            raise ValueError("not a SentencePiece model")
