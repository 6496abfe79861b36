"""Link texts whose sets of word shingles are similar (Jaccard).

The join treats sets by size. Two similar small sets share a large subset, so
each small set is listed under all its subsets of the sizes that a partner can
have in common with it. For large sets there are too many; their shingles are
dealt to parts by hash, and the set is listed under the content of every part.
The differences of two similar sets leave some part untouched, so that both
stand in its list. The boundary is where subsets begin to cost more than parts.

Lists are scanned against one of their members each, so a group of thousands of
near copies costs thousands of comparisons, not millions. Only in lists that still
hold sets of different groups afterwards is every set held against those of other
groups, by bit sketches first: each shingle flips one bit, so two sketches differ
in no more bits than their sets in shingles, and no similar pair is ruled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumap.llm.components import connected_components
from skumap.llm.words import SPACES, Words, find_words, mix, runs, slices
from skumap.sources.tables import fresh_dir, write_table

SKETCH = 16  # 64-bit words of a sketch
MISS = 1e-9  # bound on the chance that two similar large sets share no part


def _shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words make one shingle."""
    shingles = runs(words.hashes, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(shingles[a : b - size + 1])
        else:
            yield runs(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


class _Listing:
    """Which lists a shingle set stands in, for one similarity (in hundredths)."""

    def __init__(self, similarity: int):
        self.similarity = similarity
        self.bounds = [1]  # smallest size of each size class; a partner is at most one class away
        self.boundary = 0
        while self._subsets(self.boundary + 1) <= self.boundary + 1 + sum(map(self.parts, self.classes(self.boundary + 1))):
            self.boundary += 1

    def _missing(self, size: int) -> int:
        """Shingles of a set that a similar set may lack."""
        return size * (100 - self.similarity) // 100

    def _subsets(self, size: int) -> int:
        return sum(math.comb(size, i) for i in range(self._missing(size) + 1))

    def classes(self, size: int) -> tuple[int, int]:
        """Size classes whose parts a set of this size is listed under: its own and the one below."""
        while self.bounds[-1] <= size:
            self.bounds.append(-(-self.bounds[-1] * 100 // self.similarity))
            self.bounds[-1] = max(self.bounds[-1], self.bounds[-2] + 1)
        own = int(np.searchsorted(self.bounds, size, side="right")) - 1
        return own, max(0, own - 1)

    @cache
    def parts(self, size_class: int) -> int:
        """How many parts: so many that similar sets share a filled one but for a chance of MISS."""
        while len(self.bounds) < size_class + 2:
            self.classes(self.bounds[-1])
        low, high = self.bounds[size_class], self.bounds[size_class + 1] - 1
        differences = high * (100 - self.similarity) // self.similarity
        common = max(1, 2 * low * self.similarity // (100 + self.similarity))
        if not differences:
            return 1
        # Differences touch at most as many parts as there are of them; all common shingles in those would be a miss.
        enough = max(differences + 1, math.ceil(differences * MISS ** (-1 / common)))
        lower, upper = 1, enough
        while lower < upper:  # for many parts, differences also meet in the same part
            m = (lower + upper) // 2
            useful = math.exp(-differences / m) * (1 - math.exp(-common / m))
            lower, upper = (lower, m) if m * math.log1p(-useful) <= math.log(MISS) else (m + 1, upper)
        return lower

    def lists(self, shingles: np.ndarray) -> np.ndarray:
        size, values = len(shingles), mix(shingles)
        found = []
        if 0 < size <= self.boundary:
            total = int(values.sum(dtype=np.uint64))
            for i in range(self._missing(size) + 1):
                left = [(total - sum(out)) % (1 << 64) for out in combinations(values.tolist(), i)]
                found.append(mix(np.array(left, np.uint64) + np.uint64(size - i)))
        if size * 100 >= self.similarity * (self.boundary + 1):
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(values, out=sums[1:])
            for c in sorted(set(self.classes(size))):
                m = self.parts(c)
                part = (shingles >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)
                ends = np.flatnonzero(np.append(part[1:] != part[:-1], True)) + 1
                starts = np.append(0, ends[:-1])
                found.append(mix((sums[ends] - sums[starts]) ^ mix(part[starts] + np.uint64((c + 1) << 32))))
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate([np.zeros(0, np.uint64), *arrays])))


def _set_name(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0])


def _listed(text: str, size: int, similarity: int) -> Column:
    """Number of shingles, name of the set (equal sets, equal names) and its lists."""

    @F.arrow_udf("struct<n:bigint,name:bigint,lists:array<bigint>>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        listing = _Listing(similarity)
        for texts in batches:
            n, names, lists = [], [], []
            for part in slices(texts):
                for s in _shingle_sets(find_words(part, SPACES), size):
                    n.append(len(s))
                    names.append(_set_name(s))
                    lists.append(listing.lists(s))
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), _signed(np.array(names, np.uint64)), _long_lists(lists)], ["n", "name", "lists"])

    return listed(text)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit a shingle, flipped."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _shingles(text: str, size: int) -> Column:
    @F.arrow_udf("struct<shingles:array<bigint>,sketch:array<bigint>>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [s for part in slices(texts) for s in _shingle_sets(find_words(part, SPACES), size)]
            yield pa.StructArray.from_arrays([_long_lists(sets), _long_lists([_sketch(s) for s in sets])], ["shingles", "sketch"])

    return shingles(text)


def _similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of set names whose sets are similar."""
    first, second = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    both = pairs.join(first, "a").join(second, "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def similar_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 3, similarity: int = 90) -> DataFrame:
    """One row per text: ``key``, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of distinct shingles (``words``
    consecutive words, letters A-Z in lower case) have a Jaccard similarity of
    ``similarity`` hundredths or more. ``component_id`` is the smallest key that
    links lead to, the own one included. A text of fewer words is one shingle;
    null texts and texts without words have none and are linked with nothing.
    Rows with a null key take part and get the component of their text.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, fresh_dir(spark, name))

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("print", F.xxhash64("text"))
    listed = texts.select("key", "print", _listed("text", words, similarity).alias("set"))
    listed = stored(listed.select("key", "print", "set.*"), "shingle-lists")
    filled = listed.where("n > 0")

    entries = filled.select(F.explode("lists").alias("list"), "name")
    shared = entries.groupBy("list").agg(F.min("name").alias("first"), F.max("name").alias("last")).where("first < last")
    shared = stored(shared, "shared-lists")
    members = stored(entries.join(shared, "list").select("list", "name", "first", "last").distinct(), "list-members")

    # One text of every set that has a list in common with another set.
    chosen = members.select("name").distinct().join(filled, "name").groupBy("name").agg(F.min("print").alias("print"))
    sets = texts.join(chosen.select("print"), "print", "left_semi").dropDuplicates(["print"]).select("print", _shingles("text", words).alias("set"))
    sets = stored(chosen.join(sets, "print").select("name", "set.*"), "shingle-sets")
    sketches = sets.select("name", F.size("shingles").alias("n"), *[F.col("sketch")[i].alias(f"bits{i}") for i in range(SKETCH)])
    sets = sets.select("name", "shingles")

    def pairs(a: str, b: str, rows: DataFrame) -> DataFrame:
        return rows.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    tested = stored(pairs("name", "first", members), "candidate-pairs")
    roots = stored(connected_components(_similar(tested, sets, similarity)), "set-components")
    for step in ("last", "all"):
        placed = members.join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
        placed = stored(placed, "placed-members")
        open_lists = placed.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("list")
        placed = placed.join(stored(open_lists, "open-lists"), "list")
        if step == "last":
            new = pairs("name", "last", placed)
        else:
            left = placed.select("list", "name", "root").join(sketches, "name").alias("l")
            right = placed.select("list", "name", "root").join(sketches, "name").alias("r")
            differing = sum(F.bit_count(F.col(f"l.bits{i}").bitwiseXOR(F.col(f"r.bits{i}"))) for i in range(SKETCH))
            near = (100 + similarity) * differing <= (100 - similarity) * (F.col("l.n") + F.col("r.n"))
            both = left.join(right, (F.col("l.list") == F.col("r.list")) & (F.col("l.root") < F.col("r.root")) & near)
            new = pairs("name", "other", both.select("l.name", F.col("r.name").alias("other")))
        new = stored(new.join(tested, ["a", "b"], "left_anti"), "candidate-pairs")
        tested = tested.union(new)
        links = stored(_similar(new, sets, similarity), "similar-pairs")
        if not links.isEmpty():
            roots = stored(connected_components(roots.union(links)), "set-components")

    smallest = filled.groupBy("name").agg(F.min("key").alias("key")).join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    smallest = stored(smallest, "set-keys")
    groups = stored(smallest.groupBy("root").agg(F.min("key").alias("component_id")), "components")
    groups = stored(smallest.join(groups, "root").select("name", "component_id"), "set-components")
    return listed.join(groups, "name", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")
    )
