"""Find passages that different texts have in common, word for word or nearly so.

Every position of a text stands for the five words from there on, its shingle. An
edit inside a passage changes four shingles or more, so a passage that is still
similar keeps a long run of equal ones: 21 of 46 in fifty words at a similarity of
0.8. Of every such run the shorter run with the smallest hash is a signature, the
same in all texts that hold the long one: two similar passages always have a
signature in common, unless their words repeat themselves. All stretches with the same
smallest hash form one compact window, a node of the Cartesian tree of the
positions. Texts with a signature in common are compared around it, shingle by shingle.

Each list of texts with one signature is compared with two of its members, then
anew in lists of equal surroundings. Where places are still without a passage, or
texts in different groups, all pairs of the list are held against each other by
bit sketches of what surrounds the signature: each shingle flips one bit, so two
sketches differ in no more bits than their surroundings in shingles, and no similar
pair is ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumap.llm.components import connected_components
from skumap.llm.words import SPACES, find_words, mix, runs, slices
from skumap.sources.tables import fresh_dir, write_table

SHINGLE = 5
LEAST_WORDS = 50
SIMILARITY = 80
SKETCH = 16  # 64-bit words of a sketch
_SCATTER = 0x9E3779B97F4A7C15  # odd, so multiplying by its inverse undoes it modulo any power of two
_GATHER = pow(_SCATTER, -1, 1 << 64)


def compact_windows(values: np.ndarray, left: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
    """Rows (left, at, end) of all windows of ``least`` positions or more, by ``at``, the place of the smallest value.

    ``left`` and ``end`` bound the texts in ``values``. The Cartesian trees of all
    texts grow together, a level at a time.
    """
    bits = np.uint64(len(values).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    # Equal values are told apart by scattered places, or a repetitive text would grow a tree as deep as its repeats.
    scattered = np.arange(len(values) + 1, dtype=np.uint64) * np.uint64(_SCATTER) & low
    placed = np.append(values >> bits << bits, np.uint64(0)) | scattered
    found = [np.zeros((0, 3), np.int64)]
    while True:
        wide = end - left >= least
        left, end = left[wide], end[wide]
        if not len(left):
            windows = np.concatenate(found)
            return windows[np.argsort(windows[:, 1])]
        smallest = np.minimum.reduceat(placed, np.column_stack([left, end]).ravel())[::2]
        at = (smallest * np.uint64(_GATHER) & low).astype(np.int64)
        found.append(np.column_stack([left, at, end]))
        # In order of place, as reduceat needs them.
        left, end = np.column_stack([left, at + 1]).ravel(), np.column_stack([at, end]).ravel()


def _positions(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles of slices of the texts, with the first and end position of each text."""
    for part in slices(texts):
        words = find_words(part, SPACES)
        first, end = words.first[:-1], words.first[1:]
        yield runs(words.hashes, SHINGLE), first, np.maximum(first, end - SHINGLE + 1)


def _common(size: int, similarity: int) -> int:
    """Shingles that two similar stretches of ``size`` positions have in common."""
    return -(-2 * size * similarity // (100 + similarity))


def equal_run(least: int, similarity: int) -> int:
    """Equal shingles in a row that two similar stretches of ``least`` positions have at least."""
    common = _common(least, similarity)
    edits = (least - common) // (SHINGLE - 1)
    return -(-common // (edits + 1))


def signatures(shingles: np.ndarray, first: np.ndarray, end: np.ndarray, least: int, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, signature, place in the text), one or more for every equal run that similar stretches can share."""
    run = equal_run(least, similarity)
    size = max(1, run // 3)
    names = runs(shingles, size)
    last = np.where(end - first >= least, end - size + 1, first)
    place = np.unique(compact_windows(names, first, last, run - size + 1)[:, 1])
    text = np.searchsorted(first, place, side="right") - 1
    return text, names[place], place - first[text]


def _signatures(text: str, least: int, similarity: int) -> Column:
    """Number of positions of a text, and its signatures."""

    @F.arrow_udf("struct<positions:int,signatures:array<struct<list:bigint,at:int>>>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            positions, sizes, names, places = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles, first, end in _positions(texts):
                text, name, place = signatures(shingles, first, end, least, similarity)
                positions.append(end - first)
                sizes.append(np.bincount(text, minlength=len(first)))
                names.append(name)
                places.append(place)
            rows = pa.StructArray.from_arrays([pa.array(np.concatenate(names).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32))], ["list", "at"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), rows)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(positions).astype(np.int32)), lists], ["positions", "signatures"])

    return listed.asNondeterministic()(text)  # else filters on the result compute it twice


def _sequence(text: str) -> Column:
    """Half the bits of every shingle: enough to compare two texts with each other."""

    @F.arrow_udf("array<int>")
    def sequence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shingles[a:b] for shingles, first, end in _positions(texts) for a, b in zip(first.tolist(), end.tolist())]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.uint32).view(np.int32)))

    return sequence(text)


def _dense(held: np.ndarray, at: int, least: int, needed: int) -> tuple[int, int] | None:
    """The stretch around ``at`` whose every ``least`` positions have about ``needed`` held ones."""
    sums = np.append(0, np.cumsum(held))
    good = np.flatnonzero(sums[least:] - sums[:-least] >= needed)
    for run in np.split(good, np.flatnonzero(np.diff(good) > least) + 1) if len(good) else []:
        if run[0] <= at < run[-1] + least:
            inside = np.flatnonzero(held[run[0] : run[-1] + least]) + run[0]
            return int(inside[0]), int(inside[-1]) + 1
    return None


def _same(own: np.ndarray, other: np.ndarray, at: int, other_at: int, least: int) -> tuple[int, int, int, int] | None:
    """Equal stretches of ``least`` positions or more around two places."""
    before, after = min(at, other_at, least), min(len(own) - at, len(other) - other_at, least)
    differ = np.flatnonzero(own[at - before : at + after] != other[other_at - before : other_at + after]) - before
    start, end = max(differ[differ < 0], default=-before - 1) + 1, min(differ[differ >= 0], default=after)
    return (int(at + start), int(at + end), int(other_at + start), int(other_at + end)) if end - start >= least else None


def _covered(own: np.ndarray, other: np.ndarray, least: int, needed: int) -> np.ndarray:
    """Whether each place lies in ``least`` positions of which the other text has ``needed`` or more anywhere."""
    held = np.append(0, np.cumsum(np.isin(own, other)))
    good = np.append(0, np.cumsum(held[least:] - held[:-least] >= needed))
    place = np.arange(len(own))
    return good[np.minimum(place + 1, len(good) - 1)] > good[np.clip(place - least + 1, 0, len(good) - 1)]


def common_stretches(own: np.ndarray, other: np.ndarray, matches: np.ndarray, least: int, similarity: int) -> list[tuple[int, int, int, int]]:
    """Similar stretches of two shingle sequences, as (start, end) in both, ends exclusive.

    ``matches`` has a row (place, other place) for every signature they share.
    Stretches grow with the surroundings looked at, for as long as they stay similar.
    """
    found: list[tuple[int, int, int, int]] = []
    needed = _common(least, similarity)
    matches = matches[_covered(own, other, least, needed)[matches[:, 0]]]
    if len(matches):
        matches = matches[_covered(other, own, least, needed)[matches[:, 1]]]
    for at, other_at in sorted(matches.tolist()):
        if found and at < found[-1][1]:
            continue
        reach, best = 2 * least, None
        while True:
            left, other_left = max(0, at - reach), max(0, other_at - reach)
            near, other_near = own[left : at + reach], other[other_left : other_at + reach]
            span = _dense(np.isin(near, other_near), at - left, least, needed)
            other_span = span and _dense(np.isin(other_near, near[slice(*span)]), other_at - other_left, least, needed)
            if not other_span:
                break
            a, b = np.unique(near[slice(*span)]), np.unique(other_near[slice(*other_span)])
            common = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * common < similarity * (len(a) + len(b) - common):
                break
            best = span[0] + left, span[1] + left, other_span[0] + other_left, other_span[1] + other_left
            if not (left and span[0] < least or at + reach < len(own) and span[1] > len(near) - least):
                break
            reach *= 4
        # What surrounds an exact repeat can be too different for the whole to be similar.
        best = best or _same(own, other, at, other_at, least)
        if best:
            found.append(best)
    return found


def _stretches(least: int, similarity: int) -> Column:
    @F.arrow_udf("array<struct<start:int,end:int,other_start:int,other_end:int>>")
    def stretches(own: pa.Array, other: pa.Array, matches: pa.Array) -> pa.Array:
        rows = []
        for a, b, m in zip(own, other, matches):
            table = np.column_stack([m.values.field(i).to_numpy() for i in range(2)])
            found = common_stretches(a.values.to_numpy(), b.values.to_numpy(), table, least, similarity)
            rows.append([dict(zip(("start", "end", "other_start", "other_end"), f)) for f in found])
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "other_start", "other_end")])))

    return stretches.asNondeterministic()("own", "other", "matches")  # else filters on the result compute it twice


def surroundings(shingles: np.ndarray, lists: np.ndarray, at: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, new list) of places listed anew by ``size`` shingles around them.

    Places that lie in ``least`` equal shingles of two texts, at the same distance
    from their start, have a new list in common.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64))
    rows, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for before in [*range(0, size - 1, least - size + 1), size - 1]:
        row = np.flatnonzero((at >= before) & (at - before + size <= len(shingles)))
        around = shingles[(at[row] - before)[:, None] + np.arange(size)].astype(np.uint64)
        rows.append(row)
        names.append(mix(mix(lists[row] + np.uint64(before)) + (mix(around) * weights).sum(axis=1, dtype=np.uint64)))
    return np.concatenate(rows), np.concatenate(names)


def _surroundings(size: int, least: int) -> Column:
    @F.arrow_udf("array<struct<list:bigint,at:int,open:boolean>>")
    def listed(sequences: pa.Array, places: pa.Array) -> pa.Array:
        sizes, rows = [0], []
        for sequence, own in zip(sequences, places):
            lists, at, is_open = (own.values.field(i) for i in range(3))
            row, name = surroundings(sequence.values.to_numpy(), lists.to_numpy().view(np.uint64), at.to_numpy(), size, least)
            sizes.append(len(row))
            rows.append(pa.StructArray.from_arrays([pa.array(name.view(np.int64)), at.take(pa.array(row)), is_open.take(pa.array(row))], ["list", "at", "open"]))
        values = pa.concat_arrays(rows) if rows else pa.array([], pa.struct([("list", pa.int64()), ("at", pa.int32()), ("open", pa.bool_())]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), values)

    return listed("sequence", "places")


def sketches(shingles: np.ndarray, at: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of positions up to ``reach`` from each place, and their sketch: one bit a shingle, flipped."""
    around = at[:, None] + np.arange(-reach, reach)
    inside = (around >= 0) & (around < len(shingles))
    bits = 64 * SKETCH
    bit = mix(shingles.astype(np.uint64))[np.where(inside, around, 0)] % np.uint64(bits)
    bit = bit.astype(np.int64) + np.arange(len(at))[:, None] * bits
    odd = np.bincount(bit[inside], minlength=len(at) * bits) & 1
    return inside.sum(axis=1), np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(at), SKETCH)


def _sketches(reach: int) -> Column:
    names = ["list", "at", "open", "size", *[f"bits{i}" for i in range(SKETCH)]]
    types = [pa.int64(), pa.int32(), pa.bool_(), pa.int32(), *[pa.int64()] * SKETCH]
    kind = "list:bigint,at:int,open:boolean,size:int," + ",".join(f"{n}:bigint" for n in names[4:])

    @F.arrow_udf(f"array<struct<{kind}>>")
    def sketched(sequences: pa.Array, places: pa.Array) -> pa.Array:
        sizes, rows = [0], []
        for sequence, own in zip(sequences, places):
            columns = [own.values.field(i) for i in range(3)]
            own_sequence, at = sequence.values.to_numpy(), columns[1].to_numpy()
            for i in range(0, len(at), 1000):
                size, bits = sketches(own_sequence, at[i : i + 1000], reach)
                parts = [*[c.slice(i, 1000) for c in columns], pa.array(size.astype(np.int32)), *[pa.array(np.ascontiguousarray(b)) for b in bits.T]]
                rows.append(pa.StructArray.from_arrays(parts, names))
            sizes.append(len(at))
        values = pa.concat_arrays(rows) if rows else pa.array([], pa.struct(list(zip(names, types))))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), values)

    return sketched("sequence", "places")


def _spans(links: DataFrame) -> DataFrame:
    """``print``, ``start`` and ``end`` of all passages in both texts of every link."""
    own = links.select("print", F.inline("found")).select("print", "start", "end")
    return own.union(links.select(F.col("pivot").alias("print"), F.inline("found")).select("print", "other_start", "other_end")).distinct()


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Texts that share passages of ``least_words`` words or more with other rows.

    Returns ``key``, ``component_id`` (the smallest key that common passages lead
    to) and ``passages`` (first word and end, exclusive). Texts without such a
    passage aren't returned, nor are null texts and shorter ones. Equal texts share all
    they have. A common passage is one whose five-word shingles are similar by
    ``similarity`` hundredths.
    A text that holds a passage several times has all of them in ``passages``.
    """
    spark, least = docs.sparkSession, least_words - SHINGLE + 1
    needed = _common(least, similarity)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, fresh_dir(spark, name))

    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("print", F.xxhash64("text"))
    listed = stored(texts.select("key", "print", _signatures("text", least, similarity).alias("s")).select("key", "print", "s.*").where(F.size("signatures") > 0), "passage-signatures")
    owners = stored(listed.groupBy("print").agg(F.min("key").alias("first_key"), F.count("*").alias("copies"), F.max("positions").alias("last")), "passage-texts")

    entries = listed.select("print", F.inline("signatures"))
    shared = stored(entries.groupBy("list").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low < high").select("list"), "shared-signatures")
    members = stored(entries.join(shared, "list").distinct(), "signature-members")
    sequences = texts.join(members.select("print").distinct(), "print", "left_semi").dropDuplicates(["print"]).select("print", _sequence("text").alias("sequence"))
    sequences = stored(sequences, "passage-sequences")

    def compared(matched: DataFrame) -> DataFrame:
        """Passages around the ``matches`` of every ``print`` with its ``pivot``."""
        both = matched.join(sequences.toDF("print", "own"), "print").join(sequences.toDF("pivot", "other"), "pivot")
        return stored(both.select("print", "pivot", _stretches(least, similarity).alias("found")).where(F.size("found") > 0), "common-passages")

    def with_pivots(places: DataFrame) -> DataFrame:
        """Open places, and those of other groups, beside the first and last text of their list."""
        end = F.struct("print", "at", "root")
        ends = places.groupBy("list").agg(F.min(end).alias("low"), F.max(end).alias("high"), F.min("root").alias("first"), F.max("root").alias("last"), F.max("open").alias("open"))
        ends = ends.where("low.print != high.print AND (open OR first != last)")
        pivots = ends.select("list", F.inline(F.array("low", "high"))).toDF("list", "pivot", "other_at", "pivot_root")
        matched = places.join(stored(pivots, "signature-pivots"), "list").where("print != pivot AND (open OR root != pivot_root)")
        return matched.groupBy("print", "pivot").agg(F.collect_set(F.struct("at", "other_at")).alias("matches"))

    def unsettled(places: DataFrame, found: DataFrame, roots: DataFrame) -> DataFrame:
        """Places of all lists that have one without a passage, or texts of different groups."""
        covered = places.where("open").join(_spans(found), "print").where("at >= start AND at < end").select("print", "list", "at", F.lit(True).alias("covered")).distinct()
        placed = places.drop("root").join(covered, ["print", "list", "at"], "left").join(roots.withColumnRenamed("node", "print"), "print", "left")
        placed = stored(placed.select("list", "print", "at", F.coalesce("root", "print").alias("root"), (F.col("open") & F.col("covered").isNull()).alias("open")), "placed-signatures")
        lists = placed.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("open").alias("open")).where("open OR low < high")
        return stored(placed.join(lists.select("list"), "list", "left_semi"), "unsettled-places")

    def around(places: DataFrame, listed: Column) -> DataFrame:
        near = places.groupBy("print", "root").agg(F.collect_list(F.struct("list", "at", "open")).alias("places"))
        return near.join(sequences, "print").select("print", "root", F.inline(listed))

    places = members.select("list", "print", "at", F.col("print").alias("root"), F.lit(True).alias("open"))
    links = found = compared(with_pivots(places))
    roots = stored(connected_components(found.select("print", "pivot")), "passage-roots")
    places = unsettled(places, found, roots)

    found = compared(with_pivots(stored(around(places, _surroundings(needed, least)), "signature-surroundings")))
    links = links.union(found)
    roots = stored(connected_components(roots.union(found.select("print", "pivot"))), "passage-roots")
    places = unsettled(places, found, roots)

    # Similar stretches around a signature lie within this reach of it, edits included.
    sketched = stored(around(places, _sketches(2 * least - needed)), "signature-sketches")
    left, right = sketched.alias("l"), sketched.alias("r")
    differing = sum(F.bit_count(F.col(f"l.bits{i}").bitwiseXOR(F.col(f"r.bits{i}"))) for i in range(SKETCH))
    apart = (F.col("l.root") != F.col("r.root")) | F.col("l.open") | F.col("r.open")
    near = differing <= F.col("l.size") + F.col("r.size") - 2 * needed
    both = left.join(right, (F.col("l.list") == F.col("r.list")) & (F.col("l.print") < F.col("r.print")) & apart & near)
    both = both.select("l.print", F.col("r.print").alias("pivot"), F.struct("l.at", F.col("r.at").alias("other_at")).alias("match"))
    found = compared(both.groupBy("print", "pivot").agg(F.collect_set("match").alias("matches")))
    links = links.union(found)
    roots = connected_components(roots.union(found.select("print", "pivot")))

    whole = owners.where("copies > 1").select("print", F.lit(0).alias("start"), F.col("last").alias("end"))
    spans = _spans(links).union(whole)
    words = F.struct("start", (F.col("end") + SHINGLE - 1).alias("end"))
    spans = spans.groupBy("print").agg(F.array_sort(F.collect_set(words)).alias("passages"))
    named = owners.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = stored(named.select("print", "root", "first_key"), "passage-groups")
    groups = stored(named.groupBy("root").agg(F.min("first_key").alias("component_id")), "passage-groups")
    result = stored(spans.join(named, "print").join(groups, "root").select("print", "component_id", "passages"), "text-passages")
    return listed.select("key", "print").join(result, "print").select(F.col("key").alias(key), "component_id", "passages")
