"""An array-backed SentencePiece vocabulary for vectorised substring lookups."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from smelthouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Lists,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)
from smelthouse.llm.words import HashIndex

SPACE = "▁"

# Field numbers in the SentencePiece model protobuf, followed by its model type and piece type enum values.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_KIND = 3
_MODEL_KIND = 3
_SPACE_AS_SUFFIX = 24
_ADDS_PREFIX = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_UNKNOWN_SURFACE = " ⁇ "


def to_code_points(texts: pa.Array) -> Lists:
    """Return the Unicode code points of each text."""
    encoded = Lists.from_arrow(texts)
    starts = np.flatnonzero(encoded.values & 0xC0 != 0x80)
    values = np.frombuffer(encoded.values.tobytes().decode().encode("utf-32-le"), "<u4")
    return Lists(values, np.searchsorted(starts, encoded.bounds))


def extend(hashes: np.ndarray, char_hashes: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character, given as the `mix64` hash of its code point."""
    return hashes * GOLDEN_RATIO_64 + char_hashes


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary data in arrays indexed by piece id. `byte_ids` is empty if the model has no byte fallback."""

    processor: SentencePieceProcessor
    is_bpe: bool
    adds_prefix: bool
    pieces: list[str]
    normal_ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    surfaces: Lists
    byte_ids: np.ndarray
    keys: HashIndex

    @classmethod
    def parse(cls, model: bytes) -> "Vocabulary":
        """Parse the contents of a SentencePiece `.model` file."""
        processor = SentencePieceProcessor(model_proto=model)
        fields = list(_fields(model))
        trainer, normaliser = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER)
        )
        piece_types = [
            dict(_fields(piece)).get(_PIECE_KIND, _NORMAL)
            for number, piece in fields
            if number == _PIECE
        ]
        model_type = trainer.get(_MODEL_KIND, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that mark spaces before words are supported"
            )
        if not set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

        ids = list(range(len(piece_types)))
        pieces = processor.id_to_piece(ids)
        normal_ids = np.flatnonzero(np.array(piece_types) == _NORMAL)
        if any(SPACE in pieces[piece_id].lstrip(SPACE) for piece_id in normal_ids):
            raise ValueError("models whose pieces span several words are not supported")
        code_points = to_code_points(pa.array(pieces))
        exponents = np.repeat(code_points.sizes - 1, code_points.sizes) - concat_ranges(
            0, code_points.sizes
        )
        terms = mix64(code_points.values) * GOLDEN_RATIO_64 ** exponents.astype(
            np.uint64
        )
        hashes = np.add.reduceat(terms, code_points.bounds[:-1])
        surfaces = [
            _decode_piece(piece, piece_type)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        byte_pieces = (
            [f"<0x{byte:02X}>" for byte in range(256)] if _BYTE in piece_types else []
        )
        return cls(
            processor=processor,
            is_bpe=model_type == _BPE,
            adds_prefix=bool(normaliser.get(_ADDS_PREFIX, 1)),
            pieces=pieces,
            normal_ids=normal_ids,
            scores=np.array(processor.get_score(ids)),
            lengths=code_points.sizes,
            hashes=hashes,
            surfaces=Lists(
                np.frombuffer(b"".join(surfaces), np.uint8),
                sizes_to_offsets([len(surface) for surface in surfaces]),
            ),
            byte_ids=np.array(
                [processor.piece_to_id(piece) for piece in byte_pieces], np.int32
            ),
            keys=HashIndex(hashes[normal_ids]),
        )

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash in the sorted hash index and return its piece id, or -1 if it is not found."""
        positions = self.keys.positions(hashes.ravel())
        return (
            np.where(positions >= 0, self.normal_ids[positions], -1)
            .astype(np.int32)
            .reshape(hashes.shape)
        )

    def ids_of_joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece formed by concatenating each pair, or -1 if it is not in the vocabulary."""
        return self.ids_of(
            self.hashes[left] * GOLDEN_RATIO_64 ** self.lengths[right].astype(np.uint64)
            + self.hashes[right]
        )


def _decode_piece(piece: str, piece_type: int) -> bytes:
    """Decode a piece to the bytes of its surface form."""
    if piece_type == _BYTE:
        return bytes.fromhex(piece[3:5])
    return {
        _NORMAL: piece.replace(SPACE, " "),
        _UNKNOWN: _UNKNOWN_SURFACE,
        _CONTROL: "",
    }[piece_type].encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        wire_type = tag & 7
        if wire_type in (0, 2):
            value, position = _read_varint(message, position)
        else:
            value = {1: 8, 5: 4}[wire_type]
        if wire_type:
            value, position = message[position : position + value], position + value
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
        if message[position - 1] < 0x80:
            return value, position
