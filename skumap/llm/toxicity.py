"""Toxicity scores by logistic regression over hashed word features.

Features are the distinct words, word stems (their first 4 and 6 bytes, which
inflected forms share), word pairs and pairs with one word between of a whole
text, hashed to 2**20 coordinates. FTRL-proximal learning gives
each coordinate its own rate, and its L1 term leaves most weights at exactly
zero, so that a model is a short list of coordinates every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from skumap.llm.words import NOT_ALPHANUMERIC, find_words, mix, slices, stems

HASH_BITS = 20
STEMS = (4, 6)
TRAINING_ROWS = 12_000


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by coordinate, and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all features, with the index of the text each is from."""
    words = find_words(texts, NOT_ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found = [mix(words.hashes), *[mix(stems(words, size) + np.uint64(size)) for size in STEMS]]
    owners = [owner] * len(found)
    for gap in (1, 2):
        left, right = words.hashes[:-gap], words.hashes[gap:]
        same = owner[:-gap] == owner[gap:]
        found.append(mix(left * np.uint64(2 * gap + 1) + right)[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.concatenate(owners)


def _distinct(coordinates: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(owners << HASH_BITS | coordinates)
    return keys & ((1 << HASH_BITS) - 1), keys >> HASH_BITS


@F.arrow_udf(ArrayType(IntegerType()))
def text_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Sorted distinct coordinates of each text."""
    for texts in batches:
        parts = []
        for part in slices(texts):
            coordinates, owners = _distinct(*_features(part))
            offsets = np.searchsorted(owners, np.arange(len(part) + 1)).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(coordinates.astype(np.int32))))
        yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])


def ftrl(examples: list[tuple[np.ndarray, int]], alpha: float, beta: float, l1: float, l2: float, epochs: int) -> ToxicityModel:
    """FTRL-proximal over the examples in their order; the last coordinate is the intercept, free of L1."""
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at >> HASH_BITS, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for coordinates, label in examples:
            at = np.append(coordinates, 1 << HASH_BITS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha * w
            n[at] += error * error
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(kept.astype(np.int32), w[kept], float(w[-1]))


def fit(
    labelled: DataFrame, text: str = "text", label: str = "toxic", *,
    rows: int = TRAINING_ROWS, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1, epochs: int = 8,
) -> ToxicityModel:
    """Learn from labelled texts (label 1: toxic, 0: not; null labels are left out).

    The learner sees its examples one after another in a single task, so
    ``labelled`` has to be bounded: more than ``rows`` rows raise an error.
    Take larger sets down with ``labelled_sample``. Without any rows every
    score is 0.5.
    """
    examples = labelled.where(F.col(label).isNotNull()).select(text_features(text).alias("at"), F.col(label).cast("int").alias("label"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(a.values.to_numpy(), y.as_py()) for b in batches for a, y in zip(b["at"], b["label"])]
        if len(found) > rows:
            raise ValueError(f"{len(found)} labelled rows; at most {rows} are learnt from")
        # A fixed order that doesn't depend on how the rows arrived.
        found.sort(key=lambda e: (int(e[0].astype(np.int64).sum()) * 2654435761 % (1 << 32), e[1], e[0].tobytes()))
        model = ftrl(found, alpha, beta, l1, l2, epochs)
        columns = [[model.coordinates.tobytes()], [model.weights.tobytes()], [model.intercept]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["coordinates", "weights", "intercept"])

    row = examples.repartition(1).mapInArrow(learn, "coordinates binary, weights binary, intercept double").first()
    if row is None:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), 0.0)
    return ToxicityModel(np.frombuffer(row.coordinates, np.int32), np.frombuffer(row.weights), row.intercept)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *, rows: int, key: str = "doc_id") -> DataFrame:
    """Texts of at most about ``rows`` labelled documents, picked by a hash of their key.

    Only the picked labels, whose number ``rows`` bounds, are sent to every
    task; texts are not shuffled. Of several labels of a document the largest
    counts.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    share = min(1.0, 0.97 * rows / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_003)) < share * 1_000_003)
    return docs.select(key, "text").join(F.broadcast(picked.select(key, label)), key)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << HASH_BITS)
        weights[model.coordinates] = model.weights
        for texts in batches:
            scores = [np.zeros(0)]
            for part in slices(texts):
                coordinates, owners = _features(part)
                used = weights[coordinates] != 0
                coordinates, owners = _distinct(coordinates[used], owners[used])
                total = np.bincount(owners, weights[coordinates], len(part)) + model.intercept
                scores.append(1 / (1 + np.exp(-np.clip(total, -700, 700))))
            yield pa.array(np.concatenate(scores))

    return score(text)
