"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A rank file (one base64 token and its rank a line) is turned into a
SentencePiece BPE model without training: every byte becomes one character,
every token a piece whose score is its negative rank, and normalisation is the
identity. SentencePiece then merges the best-scored neighbours first, which is
merging by rank. Texts are first cut into pre-tokens, each encoded apart.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from pathlib import Path
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes become the letters from U+0100 on: none is a space, a control character
# or SentencePiece's own word mark.
_FIRST_LETTER = 0x100
_TO_LETTERS = {b: _FIRST_LETTER + b for b in range(256)}
_REMEMBERED = 32 << 20  # bytes of pre-tokens and their ids that a worker keeps at hand


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in order of rank; ranks must run from 0 without gaps."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(ranks) != list(range(len(lines))) or len(set(ranks.values())) != len(lines):
        raise ValueError(f"{path}: ranks or tokens repeat or leave gaps")
    if missing := [b for b in range(256) if bytes([b]) not in set(ranks.values())]:
        raise ValueError(f"{path}: no token for the single bytes {missing}")
    return [ranks[i] for i in range(len(lines))]


def _letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a whole number or a 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialised SentencePiece BPE model; piece ids are ranks, the unknown piece comes last."""
    pieces = [_field(1, _letters(t).encode()) + _field(2, float(-rank)) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(40, len(tokens))  # model type BPE, id of the unknown piece
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class _Encoded(dict):
    """Ids of pre-tokens as 32-bit numbers, encoded when first asked for."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = 0

    def __missing__(self, part: str) -> bytes:
        ids = self.pieces.encode(_letters(part.encode()))
        self[part] = packed = struct.pack(f"={len(ids)}i", *ids)
        self.size += getsizeof(part) + getsizeof(packed) + 100  # with the place in the table
        return packed


class _Encoder:
    """Encodes whole texts; keeps the ids of recent pre-tokens at hand."""

    def __init__(self, model: bytes):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known = _Encoded(model)

    def encode(self, text: str) -> np.ndarray:
        if self.known.size > _REMEMBERED:
            self.known.clear()
            self.known.size = 0
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.split(text))), np.int32)


def encode(text: Column | str, tokens: list[bytes]) -> Column:
    """Token ids (array<int>) of whole texts; a null or empty text has none."""
    model = sentencepiece_model(tokens)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        for texts in batches:
            found = [encoder.encode(t.as_py() or "") for t in texts]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return ids(text)


def decode(ids: Column | str, tokens: list[bytes]) -> Column:
    """Bytes that token ids stand for; null ids give no bytes, an unknown id fails."""

    @F.arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, a.values.to_numpy().tolist())) if a.is_valid else b"" for a in arrays], pa.binary())

    return texts(ids)
