"""Group texts that are byte for byte equal.

Every partition counts the fingerprints of its texts in a counting quotient
filter. Filters merge without loss, by their sorted remainders. Only
fingerprints counted more than once can belong to copies; the texts behind
them, and no others, are then compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumap.sources.tables import fresh_dir, write_table

REMAINDER_BITS = 32
SEGMENT_FINGERPRINTS = 500_000


class CountingQuotientFilter:
    """Counts of 64-bit fingerprints, without loss.

    A fingerprint's upper half is its quotient, the lower half its remainder.
    Remainders are stored in runs, one for each occupied quotient and sorted
    within it, beside their counts.
    """

    def __init__(self, quotients: np.ndarray, run_ends: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        self.quotients, self.run_ends, self.remainders, self.counts = quotients, run_ends, remainders, counts

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """Count uint64 fingerprints, each once or as often as ``counts`` says."""
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = np.ones(len(order), np.int64) if counts is None else counts[order]
        new = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
        counts = np.add.reduceat(counts, new) if len(new) else counts
        fingerprints = fingerprints[new]
        quotients = (fingerprints >> np.uint64(REMAINDER_BITS)).astype(np.uint32)
        ends = np.flatnonzero(np.append(quotients[1:] != quotients[:-1], True)[: len(quotients)]) + 1
        return cls(quotients[ends - 1], ends.astype(np.uint32), fingerprints.astype(np.uint32), counts)

    def fingerprints(self) -> np.ndarray:
        lengths = np.diff(self.run_ends.astype(np.int64), prepend=0)
        return np.repeat(self.quotients, lengths).astype(np.uint64) << np.uint64(REMAINDER_BITS) | self.remainders

    @classmethod
    def merge(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        """One filter with the counts of all."""
        return cls.build(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))

    def to_bytes(self) -> list[bytes]:
        return [x.tobytes() for x in (self.quotients, self.run_ends, self.remainders, self.counts)]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> CountingQuotientFilter:
        return cls(*(np.frombuffer(p, t) for p, t in zip(parts, (np.uint32, np.uint32, np.uint32, np.int64))))


FILTER = "segment int, quotients binary, run_ends binary, remainders binary, counts binary"


def repeated_fingerprints(fingerprints: DataFrame, segments: int) -> DataFrame:
    """Values of the only column (long) that occur more than once.

    The fingerprint range is cut into ``segments``; each merges in its own task.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [CountingQuotientFilter.build(b.column(0).to_numpy().view(np.uint64)) for b in batches]
        if not filters:
            return
        whole = CountingQuotientFilter.merge(filters)
        prints, counts = whole.fingerprints(), whole.counts
        owner = ((prints >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(owner, np.arange(segments + 1))
        rows = [(s, *CountingQuotientFilter.build(prints[a:b], counts[a:b]).to_bytes()) for s, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])], ["segment", "quotients", "run_ends", "remainders", "counts"]
        )

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        merged = CountingQuotientFilter.merge([CountingQuotientFilter.from_bytes(list(r)) for r in pieces.drop(columns="segment").itertuples(index=False, name=None)])
        return pd.DataFrame({"fingerprint": merged.fingerprints()[merged.counts > 1].view(np.int64)})

    return fingerprints.mapInArrow(build, FILTER).groupBy("segment").applyInPandas(merge, "fingerprint long")


def exact_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the copy that stays and the size of its group.

    Null texts count as empty ones. Of equal texts the row with the largest key
    stays; a null key is smaller than any other. Returns ``key``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    digests = write_table(rows.select("key", "fingerprint", F.sha2("text", 256).alias("text_sha256")), fresh_dir(spark, "text-digests"))
    segments = 1 + digests.count() // SEGMENT_FINGERPRINTS
    repeated = write_table(repeated_fingerprints(digests.select("fingerprint"), segments), fresh_dir(spark, "repeated-fingerprints"))
    # Grouping by the text itself compares its bytes. Equal texts of a partition
    # meet before the shuffle, so a very common text isn't a hot key.
    groups = (
        rows.join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "text")
        .agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
        .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups = write_table(groups, fresh_dir(spark, "copy-groups"))
    alone = F.col("group_size").isNull()
    joined = digests.join(groups, ["fingerprint", "text_sha256"], "left")
    return joined.select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
