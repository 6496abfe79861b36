"""Mine hard negatives: rows of another label that an anchor scores almost like its own.

An anchor's positives are its best rows of the same label. The negatives of a
positive lie in a window below its score, and the windows of one anchor
overlap. Their upper limits cut all scores into slots that don't overlap. The
best few rows of each slot answer every window: those of its own slot and the lower
ones, merged from the top.

Anchors meet all rows in blocks. Each task scores one block of anchors against one
block of rows and hands on only the best rows of each slot, so no group grows with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumap.sources.tables import fresh_dir, write_table

BLOCK = 16_384  # anchors, and rows, that one task holds
_CELLS = 1 << 20  # scores worked on at a time


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing last components are 0."""
    vectors = table["vector"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point takes them as long as it holds every sum exactly."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def best_by_slot(scores: np.ndarray, allowed: np.ndarray, limits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, slot, row) of the ``most`` best allowed rows in each slot; of equal scores the first row.

    ``limits`` holds each anchor's upper limits, falling; slot j has the scores up to
    limit j that are above limit j + 1.
    """
    order = np.argsort(np.where(allowed, -scores, np.iinfo(np.int64).max), axis=1, kind="stable")
    last = allowed.sum(1)
    above = np.stack([(allowed & (scores > limits[:, [j]])).sum(1) for j in range(limits.shape[1])] + [last], 1)
    place = above[:, :-1, None] + np.arange(most)
    anchor, slot, i = np.nonzero(place < above[:, 1:, None])
    return anchor, slot, order[anchor, place[anchor, slot, i]]


def _best(width: int, most: int, *, same_label: bool):
    """Function for one block of anchors and one of rows."""

    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, 4), np.int64)]
        if len(anchors) and len(rows):
            rows = rows.sort_by("key")
            keys, labels, vectors = rows["key"].to_numpy(), rows["label"].to_numpy(), _matrix(rows, width)
            own, own_labels, own_vectors = anchors["key"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors, width)
            limits = np.stack(anchors["limits"].to_numpy())
            step = max(1, _CELLS // len(rows))
            for a in range(0, len(own), step):
                part = slice(a, a + step)
                scores = _scores(own_vectors[part], vectors)
                same = own_labels[part, None] == labels
                allowed = same & (own[part, None] != keys) if same_label else ~same
                anchor, slot, row = best_by_slot(scores, allowed, limits[part], most)
                found.append(np.column_stack([own[part][anchor], slot, keys[row], scores[anchor, row]]))
        return pa.table(dict(zip(("anchor", "slot", "key", "score"), np.concatenate(found).T)))

    return best


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, block: int = BLOCK,
) -> DataFrame:
    """For every anchor and positive the best rows of other labels in the window below the positive's score.

    ``is_anchor`` picks the anchors among the rows. Components are scaled and rounded
    down to whole numbers, and scores are inner products of those. The window runs from ``lowest``
    to ``highest`` hundredths of the positive's score; that of a negative score is
    empty. Higher scores come first, ties go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both
    scores. Rows without a key or label, and vectors that are null or hold
    a null or non-finite component, take no part. Shorter vectors
    count as filled up with zeros. Scores have to fit 64 bits. Repeated rows are
    compared like others, but rows with the anchor's key are never its positives.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    total, asked, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    row_blocks, anchor_blocks = 1 + total // block, 1 + asked // block
    everywhere = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda blocks: F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    others = rows.select("key", "label", "vector", own(row_blocks).alias("r"), everywhere(anchor_blocks).alias("a"))

    def best(anchors: DataFrame, most: int, by: list[str], same_label: bool) -> DataFrame:
        """The ``most`` best rows of every anchor and slot, first within blocks, then of all."""
        placed = anchors.select("key", "label", "vector", "limits", own(anchor_blocks).alias("a"), everywhere(row_blocks).alias("r")).toDF("key", "label", "vector", "limits", "a", "r")
        both = placed.groupBy(*by).cogroup(others.groupBy(*by))
        found = both.applyInArrow(_best(width or 0, most, same_label=same_label), "anchor long, slot long, key long, score long")
        order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key")
        return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= most)

    anchors = rows.where("is_anchor").select("key", "label", "vector")
    no_limit = F.array(F.lit((1 << 63) - 1))
    near = best(anchors.withColumn("limits", no_limit), positives, ["label", "a", "r"], True)
    near = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("n", "key", "score"))).alias("positives"))
    near = write_table(near, fresh_dir(vectors.sparkSession, "positives"))

    # Anchors with fewer positives repeat their last limit; the slots between equal limits stay empty.
    limits = F.expr(f"transform(positives, p -> p.score * {highest} div 100)")
    limits = F.concat(limits, F.array_repeat(F.element_at(limits, -1), F.lit(positives) - F.size("positives")))
    limited = anchors.join(near.withColumnRenamed("anchor", "key"), "key").withColumn("limits", limits)
    far = best(limited, negatives, ["a", "r"], False)
    far = far.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "key", "slot"))).alias("rows"))

    each = near.join(far, "anchor").select("anchor", "rows", F.posexplode("positives").alias("i", "positive"))
    score = F.col("positive.score")
    within = lambda r: (r["slot"] >= F.col("i")) & (-100 * r["below"]).between(lowest * score, highest * score)
    merged = F.slice(F.filter("rows", within), 1, negatives)
    return each.select("anchor", "positive", F.posexplode(merged).alias("rank", "row")).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.key").alias("positive_id"), (F.col("rank") + 1).alias("rank"),
        F.col("row.key").alias("negative_id"), F.col("positive.score").alias("positive_score"), (-F.col("row.below")).alias("negative_score"),
    )
