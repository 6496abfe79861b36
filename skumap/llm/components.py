"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumap.sources.tables import fresh_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with (``root``), for all linked nodes.

    ``links`` has two columns of one type, in any direction; null ends and links
    of a node with itself are passed over. Every step hangs the neighbours of a
    node under the smallest of them, first the larger neighbours, then the
    smaller ones, until nothing changes; chains shorten by half or more a step.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, fresh_dir(spark, "components"))

    def summary(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    links = stored(links)
    before = summary(links)
    while before[0]:
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = stored(both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least")))
        links = stored(both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct())
        least = stored(links.groupBy("node").agg(F.min("root").alias("least")))
        hung = links.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(hung.union(least.toDF("node", "root")).distinct())
        after = summary(links)
        if after == before:
            break
        before = after
    return links.union(links.select("root", "root").distinct())
