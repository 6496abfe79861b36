"""Document quality from lines labelled good or bad by a conditional random field.

Each line is described by its characters, by words said twice in a row, by
whether the text repeats it, and by the same of its neighbours. The field adds how readily good and bad lines follow each
other. A document's quality is the mean probability of a good line, by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from skumap.llm.words import find_words, slices, text_bytes

TRAINING_ROWS = 6_000
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*@^~=<>{}[]\\_+", b"|!?", b" ", b".,;:"]
_OWN = len(_CLASSES) + 6
FEATURES = 3 * _OWN + 1


@dataclass(frozen=True)
class LineModel:
    """Weights of the features of a good line, and log potentials of the first label and of each step."""

    weights: np.ndarray
    first: np.ndarray
    steps: np.ndarray


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all filled lines, and the first line of each text."""
    lines = find_words(texts, b"\n")
    raw, _ = text_bytes(texts)
    n = len(lines.starts)
    length = (lines.ends - lines.starts).astype(float)
    own = np.zeros((n, _OWN))
    for i, characters in enumerate(_CLASSES):
        is_one = np.zeros(256, np.uint8)
        is_one[list(characters)] = 1
        sums = np.append(0, np.cumsum(is_one[raw], dtype=np.int64))
        own[:, i] = 5 * (sums[lines.ends] - sums[lines.starts]) / length
    if n:
        owner = np.repeat(np.arange(len(texts)), np.diff(lines.first))
        _, which, counts = np.unique(np.stack([owner.astype(np.uint64), lines.hashes]), axis=1, return_inverse=True, return_counts=True)
        words = find_words(texts)
        again = np.append(0, np.cumsum(np.append(False, words.hashes[1:] == words.hashes[:-1])))
        begin, end = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
        own[:, -6] = 3 * (again[end] - again[np.minimum(begin + 1, end)]) / np.maximum(1, end - begin)
        own[:, -5] = counts[which.ravel()] > 1
        own[:, -4] = np.log(length) / 5
        own[:, -3] = np.minimum(length / (1 + own[:, 4] / 5 * length) / 10, 3)  # mean length of words
        own[:, -2] = np.isin(raw[lines.ends - 1], list(b".!?:\""))
        own[:, -1] = 1
    features = np.zeros((n, FEATURES))
    features[:, :_OWN], features[:, -1] = own, 1
    features[1:, _OWN : 2 * _OWN], features[:-1, 2 * _OWN : -1] = own[:-1], own[1:]
    filled = np.diff(lines.first) > 0
    features[lines.first[:-1][filled], _OWN : 2 * _OWN] = 0  # no neighbours from other texts
    features[lines.first[1:][filled] - 1, 2 * _OWN : -1] = 0
    return features, length, lines.first


def _marginals(model: LineModel, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of both labels for each line, and the expected label pairs of all steps, by forward-backward."""
    odds = np.clip(features @ model.weights, -30, 30)
    own = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], 1)
    steps = np.exp(model.steps)
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start, counts = first[:-1][order], counts[order]
    ahead, back = np.ones_like(own), np.ones_like(own)
    pairs = np.zeros((2, 2))
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), side="left")  # texts with more than t lines
    for t in range(longest):
        at = start[: active[t]] + t
        now = own[at] * (np.exp(model.first) if t == 0 else ahead[at - 1] @ steps)
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = start[: active[t + 1]] + t
        after = own[at + 1] * back[at + 1]
        both = ahead[at][:, :, None] * steps * after[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        now = after @ steps.T
        back[at] = now / now.sum(1, keepdims=True)
    both = ahead * back
    return both / both.sum(1, keepdims=True), pairs


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, *, rounds: int = 300, rate: float = 0.2, l2: float = 1e-5) -> LineModel:
    """Maximise the likelihood of the labels, where every line has its text's label."""
    filled = np.diff(first) > 0
    y = np.repeat(labels, np.diff(first))
    theta = np.zeros(FEATURES + 6)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    begins = np.bincount(labels[filled], minlength=2)
    same = np.diag(np.bincount(labels[filled], np.diff(first)[filled] - 1, 2))
    for i in range(1, rounds + 1):
        model = LineModel(theta[:FEATURES], theta[FEATURES:-4], theta[-4:].reshape(2, 2))
        marginals, pairs = _marginals(model, features, first)
        heads = marginals[first[:-1][filled]].sum(0)
        gradient = np.concatenate([features.T @ (y - marginals[:, 1]), begins - heads, (same - pairs).ravel()]) / max(1, len(y)) - l2 * theta
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    return LineModel(theta[:FEATURES], theta[FEATURES:-4], theta[-4:].reshape(2, 2))


@F.arrow_udf(ArrayType(DoubleType()))
def _described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [pa.array([], pa.list_(pa.float64()))]
        for part in slices(texts):
            features, _, first = _lines(part)
            parts.append(pa.ListArray.from_arrays(pa.array((first * FEATURES).astype(np.int32)), pa.array(features.ravel())))
        yield pa.concat_arrays(parts)


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", *, rows: int = TRAINING_ROWS) -> LineModel:
    """Learn from texts labelled 1 (good) or 0; null labels are left out.

    All examples are held in one task, so more than ``rows`` rows raise an
    error. Without rows all lines are as likely good as bad.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(x.values.to_numpy().reshape(-1, FEATURES), y.as_py()) for b in batches for x, y in zip(b["x"], b["y"])]
        if len(found) > rows:
            raise ValueError(f"{len(found)} labelled rows; at most {rows} are learnt from")
        found.sort(key=lambda e: (len(e[0]), e[1], e[0].tobytes()))  # the order in which rows arrive doesn't matter
        first = np.cumsum([0, *[len(x) for x, _ in found]])
        model = train(np.concatenate([np.zeros((0, FEATURES)), *[x for x, _ in found]]), first, np.array([y for _, y in found], int))
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([model.weights, model.first, model.steps.ravel()]).tolist()])], ["theta"])

    examples = labelled.where(F.col(label).isNotNull()).select(_described(text).alias("x"), F.col(label).cast("int").alias("y"))
    row = examples.repartition(1).mapInArrow(learn, "theta array<double>").first()
    theta = np.array(row.theta) if row else np.zeros(FEATURES + 6)
    return LineModel(theta[:FEATURES], theta[FEATURES:-4], theta[-4:].reshape(2, 2))


def quality(text: Column | str, model: LineModel) -> Column:
    """Share of a whole text, by length, that good lines make up; 0 for null texts and texts without lines."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.zeros(0)]
            for part in slices(texts):
                features, length, first = _lines(part)
                marginals, _ = _marginals(model, features, first)
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                total = np.bincount(owner, length, len(part))
                scores.append(np.bincount(owner, length * marginals[:, 1], len(part)) / np.maximum(total, 1))
            yield pa.array(np.clip(np.concatenate(scores), 0, 1))

    return score(text)
