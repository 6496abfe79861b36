"""Draw documents whose words are distributed like those of a target corpus.

Features are all runs of up to ``longest`` consecutive words, hashed to buckets. A
bucket that the target uses more than the source has a positive gain, and a
document weighs as much as the gains of its features. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, each
in proportion to how much likelier it is in the target.

Separators become single spaces, so every run of words is one stretch of text; an
overlapped search finds them all, also those that begin inside another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumap.llm.words import NOT_ALPHANUMERIC
from skumap.sources.tables import fresh_dir, write_table

_SPACED = bytes(range(256)).lower().translate(bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC)))
_RUN = r"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])"
_KEPT = 100_000  # n-grams whose buckets a worker keeps at hand
_BAND = 1 << 10  # scores that are ranked together


def _features(text: Column | str, longest: int, buckets: int) -> Column:
    """Number of words of whole texts, and how often each bucket occurs."""

    @F.arrow_udf("struct<n_words:bigint,buckets:array<int>,counts:array<int>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        runs = [regex.compile(_RUN % n) for n in range(longest)]
        known: dict[str, int] = {}
        for texts in batches:
            n_words, found, counts, ends = [], [], [], [0]
            for value in texts:
                words = b" ".join((value.as_py() or "").encode().translate(_SPACED).split()).decode()
                own: Counter[int] = Counter()
                n_words.append(words.count(" ") + 1 if words else 0)
                for run in runs:
                    for feature, n in Counter(map(methodcaller("group"), run.finditer(words, overlapped=True))).items():
                        bucket = known.get(feature)
                        if bucket is None:
                            if len(known) >= _KEPT:
                                known.clear()
                            bucket = known[feature] = crc32(feature.encode()) % buckets
                        own[bucket] += n
                found.append(np.fromiter(own.keys(), np.int32, len(own)))
                counts.append(np.fromiter(own.values(), np.int32, len(own)))
                ends.append(ends[-1] + len(own))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *x]))) for x in (found, counts)]
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), *lists], ["n_words", "buckets", "counts"])

    return counted(text)


def _bucket_counts(features: DataFrame, name: str) -> DataFrame:
    each = features.select(F.explode(F.arrays_zip("buckets", "counts")).alias("f"))
    return each.groupBy(F.col("f.buckets").alias("bucket")).agg(F.sum("f.counts").alias(name))


def _gains(source: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio of target to source per bucket, with one added to every count."""
    both = source.sparkSession.range(buckets).toDF("bucket").join(_bucket_counts(source, "s"), "bucket", "left").join(_bucket_counts(target, "t"), "bucket", "left").fillna(0)
    whole = both.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t")).first()
    count = lambda column: F.col(column).cast("double") + 1
    ratio = count("t") * float(whole.all_s + buckets) / (count("s") * float(whole.all_t + buckets))
    gains = np.zeros(buckets, np.int64)
    for row in both.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).collect():
        gains[row.bucket] = row.gain
    return gains


def _weight(gains: np.ndarray) -> Column:
    @F.arrow_udf("bigint")
    def weight(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        sums = np.append(0, np.cumsum(gains[buckets.flatten().to_numpy()] * counts.flatten().to_numpy()))
        ends = np.append(0, np.cumsum(buckets.value_lengths().to_numpy()))
        return pa.array(sums[ends[1:]] - sums[ends[:-1]])

    return weight("buckets", "counts")


def highest(scores: DataFrame, n: int) -> DataFrame:
    """``key``, ``score`` and ``rank`` of the ``n`` rows with the highest scores (whole numbers), ties to the smaller key.

    Ranks come from counts: of bands of scores, of the scores in a band, then of the
    rows with one score. So only rows of equal score are sorted in one task.
    """
    each = scores.groupBy("score").agg(F.count("*").alias("rows")).withColumn("band", F.floor(F.col("score") / _BAND))
    each = write_table(each, fresh_dir(scores.sparkSession, "score-counts"))
    before = lambda window: F.coalesce(F.sum("rows").over(window.orderBy(F.desc(F.col("score"))).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bands = each.groupBy("band").agg(F.sum("rows").alias("rows")).withColumnRenamed("band", "score")
    bands = bands.select(F.col("score").alias("band"), before(Window.partitionBy(F.lit(0))).alias("higher_bands"))
    ahead = each.withColumn("higher", before(Window.partitionBy("band"))).join(bands, "band")
    ahead = ahead.select("score", (F.col("higher") + F.col("higher_bands")).alias("higher")).where(F.col("higher") < n)
    own = F.row_number().over(Window.partitionBy("score").orderBy("key"))
    return scores.join(ahead, "score").select("key", "score", (F.col("higher") + own).alias("rank")).where(F.col("rank") <= n)


def importance_sample(
    docs: DataFrame, target: DataFrame, *, key: str = "doc_id", text: str = "text", target_text: str = "text",
    longest: int = 1, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 2024,
) -> DataFrame:
    """Weigh every text by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` words.

    Returns ``key``, ``n_features``, ``weight``, ``score`` (weight plus noise, in
    thousandths) and ``rank``, from 1 for the highest score; rows that aren't drawn have
    none. Words are stretches without ASCII characters other than letters and digits, with
    A-Z in lower case. Null texts have no words and weigh 0. The noise follows from
    ``seed`` and the key, so a repeated run draws the same rows. Of rows with one key,
    each has a rank of its own. Empty tables give no rows; an empty target weighs
    rare words highest.
    """
    spark = docs.sparkSession
    features = docs.select(F.col(key).alias("key"), _features(text, longest, buckets).alias("f")).select("key", "f.*")
    features = write_table(features, fresh_dir(spark, "word-counts"))
    wanted = write_table(target.select(_features(target_text, longest, buckets).alias("f")).select("f.*"), fresh_dir(spark, "word-counts"))

    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    n_features = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    weighed = features.select("key", "n_words", n_features.alias("n_features"), _weight(_gains(features, wanted, buckets)).alias("weight"))
    weighed = write_table(weighed.withColumn("score", F.col("weight") + noise), fresh_dir(spark, "document-weights"))

    able = weighed.where(F.col("n_words") >= least_words)
    drawn = highest(able.select("key", "score"), able.count() * percent // 100)
    return weighed.join(drawn.select("key", "rank"), "key", "left").select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
