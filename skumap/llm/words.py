"""Vectorised words of Arrow text columns: positions and 64-bit hashes.

Separators are ASCII characters, so words can be found in the UTF-8 bytes
without decoding them. Hashing works through whole texts of any length in
pieces that end at word ends, which bounds the memory of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_PIECE = 1 << 20  # bytes hashed at a time
_SLICE = 1 << 19  # bytes of text handled at a time; what is derived from them takes up to a hundred times as many
_BASE = 0x9E3779B97F4A7C13  # odd, so powers of it can be inverted modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of a slice of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # bytes, letters A-Z in lower case
    starts: np.ndarray
    ends: np.ndarray  # exclusive
    first: np.ndarray
    hashes: np.ndarray

    def text(self, start: int, end: int) -> bytes:
        """Words start to end (exclusive), joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start:end], self.ends[start:end]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = _SLICE) -> Iterator[pa.Array]:
    """Consecutive runs of texts of about ``size`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > size:
            yield texts.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    if start < len(texts):
        yield texts.slice(start)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, _PIECE + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        origin = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, origin + _PIECE, side="right")))
        n = int(ends[j - 1]) - origin
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin : origin + n]] * _power(_BASE, n)[:n], out=sums[1:])
        a, b = starts[i:j] - origin, ends[i:j] - origin
        out[i:j] = (sums[b] - sums[a]) * _power(_BASE_INVERSE, n)[a] + (b - a).astype(np.uint64)
        i = j
        if n > _PIECE:
            _powers.clear()
    return mix(out)


def find_words(texts: pa.Array, separators: bytes = SPACES) -> Words:
    """Words between separators, with letters A-Z in lower case."""
    data, offsets = text_bytes(texts)
    is_word = np.ones(256, bool)
    # Letters are folded before they are compared with the separators.
    is_word[[b for b in range(256) if int(_LOWER[b]) in separators]] = False
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    starts, ends = inside[:-1].copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[edges] = inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(_LOWER[data], starts, ends, np.searchsorted(starts, offsets), _hashes(data, starts, ends))


def stems(words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of every word, all of a shorter one."""
    return _hashes(words.data, words.starts, np.minimum(words.ends, words.starts + size))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
