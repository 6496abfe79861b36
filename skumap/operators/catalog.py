"""Current product catalog merged from uploads, keyed by product id.

The catalog is kept as two tables so that merging is idempotent and order
independent:

* ``sightings`` -- one row per (product_id, upload_id) with the first and last
  ``ingested_at`` of that product in that upload;
* ``current``   -- one row per product: its latest listing line, the greatest
  ``(ingested_at, upload_id, line_no)``.

Merging a batch of lines unions the batch's sightings and latest lines with the
stored ones and reduces them again by key. Both reductions are ``max``/``min``
aggregations, so re-merging an upload changes nothing and merging uploads one
at a time equals merging them all at once. Each reduction is a hash
aggregation with a map-side partial stage, so a product listed in a great
many lines is collapsed before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skumap.functions.prices import parse_price

ORDER_FIELDS = ("ingested_at", "upload_id", "line_no")
PAYLOAD_FIELDS = ("product_name", "about_product", "actual_price", "seller_id")

CATALOG_COLUMNS = (
    "product_id",
    "product_name",
    "about_product",
    "actual_price_text",
    "actual_price",
    "seller_id",
    "upload_id",
    "line_no",
    "first_seen_at",
    "last_seen_at",
    "upload_count",
)


@dataclass(frozen=True)
class CatalogState:
    sightings: DataFrame
    current: DataFrame


def batch_state(listings: DataFrame) -> CatalogState:
    """Sightings and latest lines of a batch of listing lines (null ids skipped)."""
    rows = listings.where(F.col("product_id").isNotNull())
    sightings = rows.groupBy("product_id", "upload_id").agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )
    latest = F.struct(*ORDER_FIELDS, *PAYLOAD_FIELDS)
    current = rows.groupBy("product_id").agg(F.max(latest).alias("latest"))
    return CatalogState(sightings, current)


def merge_states(old: CatalogState | None, new: CatalogState) -> CatalogState:
    """Reduce stored and new state by key; idempotent and order independent."""
    if old is None:
        sightings, current = new.sightings, new.current
    else:
        sightings = old.sightings.unionByName(new.sightings)
        current = old.current.unionByName(new.current)
    sightings = sightings.groupBy("product_id", "upload_id").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    current = current.groupBy("product_id").agg(F.max("latest").alias("latest"))
    return CatalogState(sightings, current)


def save_state(state: CatalogState, path: str) -> CatalogState:
    """Store a catalog state at a new path and return the stored tables."""
    spark = state.sightings.sparkSession
    state.sightings.write.mode("errorifexists").parquet(f"{path}/sightings")
    state.current.write.mode("errorifexists").parquet(f"{path}/current")
    return load_state(spark, path)


def load_state(spark: SparkSession, path: str) -> CatalogState:
    return CatalogState(spark.read.parquet(f"{path}/sightings"), spark.read.parquet(f"{path}/current"))


def upsert(old: CatalogState | None, listings: DataFrame, path: str) -> CatalogState:
    """Merge listing lines (one or many uploads) into the stored catalog and
    store the result at ``path``, a new location for this version."""
    return save_state(merge_states(old, batch_state(listings)), path)


def add_to_store(listings: DataFrame, root: str) -> None:
    """Merge a batch of listing lines into the standing catalog at ``root``.

    The batch is reduced to its own sightings and latest lines, and those are added
    to what is stored; nothing stored is read or rewritten, so a merge costs what the
    batch does. As all reductions are ``min`` and ``max``, adding a batch again, also after
    a failure half-way, changes nothing.
    """
    state = batch_state(listings)
    state.sightings.write.mode("append").parquet(f"{root}/sightings")
    state.current.write.mode("append").parquet(f"{root}/current")


def read_store(spark: SparkSession, root: str) -> CatalogState:
    """The standing catalog at ``root``, all its batches merged. Save it at a new place with
    :func:`save_state` from time to time, which leaves one row per key."""
    return merge_states(None, load_state(spark, root))


def catalog_table(state: CatalogState) -> DataFrame:
    """One row per product: latest listing plus first/last sighting and the
    number of uploads holding it."""
    summary = state.sightings.groupBy("product_id").agg(
        F.min("first_at").alias("first_seen_at"),
        F.max("last_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("upload_count"),
    )
    latest = state.current.select(
        "product_id",
        F.col("latest.product_name").alias("product_name"),
        F.col("latest.about_product").alias("about_product"),
        F.col("latest.actual_price").alias("actual_price_text"),
        parse_price("latest.actual_price").alias("actual_price"),
        F.col("latest.seller_id").alias("seller_id"),
        F.col("latest.upload_id").alias("upload_id"),
        F.col("latest.line_no").alias("line_no"),
    )
    return latest.join(summary, "product_id").select(*CATALOG_COLUMNS)


def price_changes(listings: DataFrame) -> DataFrame:
    """Products whose parsed list price changed from one upload to the next.

    Each product's price in an upload is that of its latest line there with a
    parseable price (greatest ingested_at, then line_no). Uploads of a product are ordered by
    that line's ingested_at, then upload_id, and a row is emitted wherever the
    price differs from the product's previous upload with a price. Lines are
    first reduced to one row per (product, upload) with a map-side partial
    aggregation, so a product listed in a great many lines costs one row per
    upload in the window, not one per line.
    """
    per_upload = (
        listings.where(F.col("product_id").isNotNull())
        .withColumn("__price", parse_price("actual_price"))
        .where(F.col("__price").isNotNull())
        .groupBy("product_id", "upload_id")
        .agg(F.max(F.struct("ingested_at", "line_no", "__price")).alias("__latest"))
        .select("product_id", "upload_id", F.col("__latest.ingested_at").alias("changed_at"), F.col("__latest.__price").alias("price"))
    )
    order = Window.partitionBy("product_id").orderBy("changed_at", "upload_id")
    with_previous = per_upload.withColumns(
        {"previous_upload_id": F.lag("upload_id").over(order), "previous_price": F.lag("price").over(order)}
    )
    return with_previous.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price"))).select(
        "product_id",
        "previous_upload_id",
        "upload_id",
        "previous_price",
        "price",
        (F.col("price") - F.col("previous_price")).alias("change"),
        "changed_at",
    )


def seller_shares(df: DataFrame, category_col: str, seller_col: str = "seller_id") -> DataFrame:
    """Products and share of each seller within each category.

    One row per (category, seller) with the seller's product count, the
    category's product and seller counts, the seller's share of the category
    and whether the seller holds the category's largest count (ties all
    flagged). Null categories and null sellers form groups of their own.

    Both steps are aggregations with map-side partial stages, so a seller
    holding a large part of all products reaches the shuffle as one partial
    row per task. Category totals are joined back as an aggregate rather than
    through a window, so no task ever holds all sellers of a category; the
    totals side has one row per category and Spark broadcasts it only when
    its measured size is under the broadcast threshold.
    """
    pairs = df.groupBy(category_col, seller_col).agg(F.count(F.lit(1)).alias("products"))
    totals = pairs.groupBy(category_col).agg(
        F.sum("products").alias("category_products"),
        F.count(F.lit(1)).alias("category_sellers"),
        F.max("products").alias("top_products"),
    )
    joined = pairs.alias("p").join(
        totals.alias("t"), F.col(f"p.{category_col}").eqNullSafe(F.col(f"t.{category_col}")), "inner"
    )
    return joined.select(
        F.col(f"p.{category_col}").alias(category_col),
        F.col(f"p.{seller_col}").alias(seller_col),
        F.col("products"),
        F.col("category_products"),
        F.col("category_sellers"),
        (F.col("products") / F.col("category_products")).alias("share"),
        (F.col("products") == F.col("top_products")).alias("is_top_seller"),
    )
