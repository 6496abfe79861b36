"""Remove lines that most pages of a site repeat: menus, notices, footers.

A line's frequency is relative to its site: the pages that contain it, divided by
all pages of the host. Pages with the very same text count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumap.sources.tables import fresh_dir, write_table

RATIO = 0.4  # above the third of a site that versions of one page may hold, or those would lose their text
LEAST_PAGES = 5  # on a site of fewer, every page would be its own boilerplate


def _host(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def frequent_lines(docs: DataFrame, *, host: str = "source", text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per host, hashes of the lines on more than ``ratio`` of its pages.

    A host has at most its mean number of lines a page divided by ``ratio`` of
    them, however many pages it has. Lines on fewer than ``least_pages`` pages
    are never frequent, and blank lines aren't counted. Rows without a host
    form one host; null texts are pages without lines.
    """
    filled = F.filter(_lines(F.coalesce(text, F.lit(""))), lambda line: F.trim(line) != "")
    hashes = F.array_distinct(F.transform(filled, lambda line: F.xxhash64(line)))
    # A null line stands for the page itself.
    pages = docs.select(_host(host).alias("host"), F.xxhash64(text).alias("page"), F.array_append(hashes, F.lit(None).cast("long")).alias("lines"))
    lines = pages.select("host", "page", F.explode("lines").alias("line"))
    counts = lines.groupBy("host", "line").agg(F.countDistinct("page").alias("pages")).where(F.col("line").isNull() | (F.col("pages") >= least_pages))
    counts = write_table(counts, fresh_dir(docs.sparkSession, "line-counts"))
    totals = counts.where("line IS NULL").select("host", F.col("pages").alias("total"))
    common = counts.where("line IS NOT NULL").join(totals, "host").where(F.col("pages") > ratio * F.col("total"))
    return common.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_frequent_lines(docs: DataFrame, *, host: str = "source", text: str = "text", dropped: str | None = None, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The same rows, with their host's frequent lines taken out of ``text``.

    Texts that lose no line stay as they are, null ones too; a text that loses
    all lines becomes empty. ``dropped`` names a column for the number of lines
    taken out.
    """
    common = frequent_lines(docs, host=host, text=text, ratio=ratio, least_pages=least_pages)
    # Stored first, so that the join knows how small they are and leaves the texts where they are.
    common = write_table(common.withColumnRenamed("host", "site"), fresh_dir(docs.sparkSession, "frequent-lines"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), _host(host).alias("site")).join(common, "site", "left")
    body = F.col("row")[text]
    kept = F.filter(_lines(body), lambda line: (F.trim(line) == "") | ~F.array_contains("lines", F.xxhash64(line)))
    rows = rows.select("row", F.when(F.col("lines").isNull(), _lines(body)).otherwise(kept).alias("kept"))
    count = F.coalesce(F.size(_lines(body)) - F.size("kept"), F.lit(0))
    columns = [F.array_join("kept", "\n").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.select(*columns, *([count.alias(dropped)] if dropped else []))
