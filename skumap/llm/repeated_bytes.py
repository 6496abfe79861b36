"""Remove stretches of bytes that another document with a smaller key has as well.

A suffix array sorts all suffixes by rank, doubling the length that ranks tell apart
until they are unique or long enough. Here ranks are names, computed from names of
half the length, and Spark brings equal ones together:

1. Suffixes are sampled so that all equal stretches of ``least`` bytes hold one at the same
   place. Those whose first bytes no other document has are unique and drop out.
2. The rest are named anew by all stretches they stand for. Where a document with a smaller
   key has the same name, all those stretches are repeated.
3. What is still open is named stretch by stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumap.llm.words import mix, slices, text_bytes
from skumap.sources.tables import Scratch

LEAST = 50
FIRST = 24  # bytes that the first names tell apart
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64))
_LISTS = dict.fromkeys(("name", "zone", "place"), np.int64)


def names(data: np.ndarray, size: int) -> np.ndarray:
    """Name of every ``size`` bytes in a row, built by doubling; equal bytes have equal names."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    found, length = _BYTE_NAMES[data], 1
    while length < size:
        step = min(length, size - length)
        found, length = found[: len(found) - step] * np.uint64(pow(_FACTOR, step, 1 << 64)) + found[step:], length + step
    return mix(found)


def zones(data: np.ndarray, least: int, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, zone, place) of the sampled suffixes of one text.

    Of every ``least`` bytes the suffix whose first bytes have the smallest name is sampled. Its zone
    are the stretches that agree on it: ``place % least + 1`` of them, from ``place // least`` on. Names
    and zones have 48 bits, which shuffle in fewer bytes; zones are told apart by both.
    """
    short = names(data, first)
    n = len(data) - least + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    bits = np.uint64(len(data).bit_length())
    placed = short >> bits << bits | np.arange(len(short), dtype=np.uint64)
    width, length = least - first + 1, 1
    while length < width:
        step = min(length, width - length)
        placed, length = np.minimum(placed[: len(placed) - step], placed[step:]), length + step
    at = (placed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
    size = np.diff(np.append(start, n))
    zone = size.astype(np.uint64)
    for offset in range(0, 2 * least, first):
        zone = mix(zone * np.uint64(_FACTOR) + short[start + np.minimum(offset, size + least - 1 - first)])
    return (short[at[start]] >> np.uint64(16)).view(np.int64), (zone >> np.uint64(16)).view(np.int64), start * least + size - 1


def _each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    for part in slices(texts, 1 << 19):
        data, offsets = text_bytes(part)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield data[a:b]


def _lists(rows: list[tuple[np.ndarray, ...]], fields: dict[str, type]) -> pa.Array:
    """One list of structs per row, from its columns."""
    ends = np.cumsum([0, *[len(r[0]) for r in rows]], dtype=np.int32)
    columns = [pa.array(np.concatenate([np.zeros(0, kind), *[r[i] for r in rows]]).astype(kind)) for i, kind in enumerate(fields.values())]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, list(fields)))


def _sampled(text: str, least: int, fields: list[str]) -> Column:
    @F.arrow_udf("array<struct<" + ",".join(f"{f}:bigint" for f in fields) + ">>")
    def sampled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for data in _each_text(texts):
                found = dict(zip(_LISTS, zones(data, least, min(FIRST, least))))
                rows.append(tuple(found[f] for f in fields))
            yield _lists(rows, {f: _LISTS[f] for f in fields})

    return sampled(text)


def _stretches(least: int) -> Column:
    """Name and start of every stretch in the open zones of a text."""

    @F.arrow_udf("array<struct<name:bigint,start:int>>")
    def stretches(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for data, own in zip(_each_text(texts), marks):
            start, size = own.values.field("start").to_numpy(), own.values.field("size").to_numpy()
            at = np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
            rows.append((names(data, least)[at].view(np.int64), at))
        return _lists(rows, {"name": np.int64, "start": np.int32})

    return stretches("text", "marks")


def _cut(least: int) -> Column:
    """Bytes of a text without the marked stretches, how many runs were cut out, and how long it was."""

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for data, own in zip(_each_text(texts), marks):
            edges = np.zeros(len(data) + 1, np.int64)
            if own.is_valid:
                start, size = own.values.field("start").to_numpy(), own.values.field("size").to_numpy()
                np.add.at(edges, start, 1)
                np.add.at(edges, start + size + least - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
            rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut("text", "marks")


def _repeated(rows: DataFrame, *by: str) -> DataFrame:
    """Smallest key of every name that rows of two keys or more have."""
    return rows.groupBy(*by).agg(F.min("key").alias("first_key"), F.max("key").alias("last_key")).where("first_key < last_key").drop("last_key")


def cut_repeated_bytes(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """Texts as UTF-8 bytes, without all that is covered by ``least`` bytes that also start in a document with a smaller key.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs cut out) and ``kept``, the remaining bytes in order,
    for every row. Matches may overlap and never reach across documents; what counts is what documents held before
    anything was cut. Null texts are empty, and texts shorter than ``least`` bytes stay whole. Rows with one key are the
    same document and have the same text. Rows without a key stay whole.
    """
    scratch = Scratch(docs.sparkSession)
    stored = scratch.store

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    keyed = texts.where("key IS NOT NULL AND text IS NOT NULL")
    sampled = lambda *fields: keyed.select("key", F.inline(_sampled("text", least, list(fields))))
    shared = stored(_repeated(sampled("name"), "name").select("name"), "shared-suffixes")
    suffixes = stored(sampled("name", "zone", "place").join(shared, "name"), "suffixes")
    scratch.drop(shared)

    zones_of = stored(suffixes.groupBy("name", "zone").agg(F.min("key").alias("first_key")), "suffix-zones")
    several = zones_of.groupBy("name").agg(F.count("*").alias("zones")).where("zones > 1").select("name", F.lit(True).alias("several"))
    zoned = zones_of.join(several, "name", "left")
    placed = suffixes.join(zoned, ["name", "zone"]).where("key > first_key OR several")
    start, size = F.expr(f"int(place div {least})"), F.expr(f"int(place % {least} + 1)")
    marks = placed.select("key", start.alias("start"), size.alias("size"), (F.col("key") > F.col("first_key")).alias("repeated"))
    marks = stored(marks.groupBy("key", "repeated").agg(F.collect_list(F.struct("start", "size")).alias("marks")), "suffix-marks")
    scratch.drop(suffixes, zones_of)

    open_texts = keyed.join(marks.where("NOT repeated").select("key", "marks"), "key")
    stretches = stored(open_texts.select("key", F.inline(_stretches(least))), "open-stretches")
    # Stored apart, so that the shuffle that finds them is gone from disk before the stretches are joined.
    known = stored(_repeated(stretches, "name"), "repeated-names")
    again = stretches.join(known, "name").where("key > first_key").select("key", F.struct("start", F.lit(1).alias("size")).alias("mark"))
    found = marks.where("repeated").select("key", "marks").union(again.groupBy("key").agg(F.collect_list("mark")))
    found = stored(found.groupBy("key").agg(F.flatten(F.collect_list("marks")).alias("marks")), "repeated-stretches")
    scratch.drop(marks, stretches, known)
    return texts.join(found, "key", "left").select(F.col("key").alias(key), _cut(least).alias("cut")).select(key, "cut.*")
