"""Find passages of benchmark items in texts by Wu-Manber search over words.

Every 13 consecutive words of an item form a search string (all words of a
shorter item form one). Strings of one length are searched together: a table
tells for the two words under the end of the search window how far it can move
on without missing a string; where it can't move, the strings ending in those
two words are compared with the text, word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumap.llm.words import NOT_ALPHANUMERIC, Words, find_words, runs, slices
from skumap.sources.tables import fresh_dir, write_table

WINDOW = 13
BLOCK_CHARS = 8_000_000
FOUND = "struct<n_words:bigint,hit_words:array<int>,item_ids:array<string>>"


class _Strings:
    """Search strings of one length in words, with their shift and suffix tables."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.ending: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))

    def add(self, words: Words, start: int, item: str) -> None:
        blocks = runs(words.hashes[start : start + self.length], self.block).tolist()
        for i, block in enumerate(blocks):
            self.shift[block] = min(self.shift.get(block, self.furthest), len(blocks) - 1 - i)
        self.ending[blocks[-1]][words.text(start, start + self.length)].add(item)

    def search(self, words: Words) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every occurrence."""
        blocks = runs(words.hashes, self.block).tolist()
        shift, at, first = self.shift.get, self.length - self.block, self.length - self.block
        while at < len(blocks):
            step = shift(blocks[at], self.furthest)
            if step:
                at += step
                continue
            if items := self.ending[blocks[at]].get(words.text(at - first, at - first + self.length)):
                yield at - first, items
            at += 1


def search_strings(items: list[tuple[str, str]], window: int = WINDOW) -> list[_Strings]:
    """Strings of (item id, text) pairs by length; texts without words give none."""
    by_length: dict[int, _Strings] = {}
    for item, text in items:
        words = find_words(pa.array([text]), NOT_ALPHANUMERIC)
        if total := len(words.hashes):
            length = min(window, total)
            strings = by_length.setdefault(length, _Strings(length))
            for start in range(total - length + 1):
                strings.add(words, start, item)
    return list(by_length.values())


def _search(texts: pa.Array, strings: list[_Strings]) -> Iterator[dict]:
    words = find_words(texts, NOT_ALPHANUMERIC)
    hits: dict[int, set[int]] = defaultdict(set)
    items: dict[int, set[str]] = defaultdict(set)
    for group in strings:
        for start, found in group.search(words):
            owner = int(np.searchsorted(words.first, start, side="right")) - 1
            if start + group.length <= words.first[owner + 1]:  # not across two texts
                hits[owner].update(range(start, start + group.length))
                items[owner] |= found
    for i, n in enumerate(np.diff(words.first).tolist()):
        yield {"n_words": n, "hit_words": sorted(w - int(words.first[i]) for w in hits.get(i, ())), "item_ids": sorted(items.get(i, ()))}


def _occurrences(text: Column, items: list[tuple[str, str]], window: int) -> Column:
    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = search_strings(items, window)
        kind = pa.struct([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("item_ids", pa.list_(pa.string()))])
        for texts in batches:
            yield pa.array([row for part in slices(texts) for row in _search(part, strings)], kind)

    return find(text)


def benchmark_passages(
    docs: DataFrame, items: DataFrame, result: str, *, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Add to every text what it has of the benchmark items, as column ``result``.

    ``result`` holds the number of words (``n_words``), the positions of words
    inside an occurrence (``hit_words``) and the ids of the items that occur
    (``item_ids``, sorted). Null and empty texts have no words. Items without an id
    or words are passed over; rows that repeat an id count as one item.

    Items are searched in blocks of about ``block_chars`` characters. With several blocks, only one is
    held by the driver and the tasks at a time: what a block finds is stored under the hash of
    the text, once for all copies, before the next is read.
    """
    items = items.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars

    def search(block: int) -> Column:
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct()
        return _occurrences(docs[text], [tuple(r) for r in part.collect()], window)

    if blocks == 1:
        return docs.withColumn(result, search(0))
    key = f"{result}_text_hash"
    hashed = F.sha2(F.coalesce(docs[text], F.lit("")).cast("binary"), 256).alias(key)
    stored = [write_table(docs.select(hashed, search(b).alias("found")).dropDuplicates([key]), fresh_dir(docs.sparkSession, "benchmark-hits")) for b in range(blocks)]
    merged = lambda field: F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"found.{field}")))).alias(field)
    found = reduce(DataFrame.union, stored).groupBy(key).agg(F.struct(F.max("found.n_words").alias("n_words"), merged("hit_words"), merged("item_ids")).alias(result))
    return docs.select("*", hashed).join(found, key).drop(key)


def is_contaminated(found: Column | str, share: int = 20) -> Column:
    """Whether at least one in ``share`` words stands inside an occurrence."""
    found = F.col(found) if isinstance(found, str) else found
    hits = F.size(found["hit_words"])
    return (hits > 0) & (share * hits >= found["n_words"])
