"""Runs against the whole market, prices over time, and prices that stand out.

Input is an export with its levels (:func:`skumap.operators.insights.read_tagged_export`). A segment is a
(level 1, level 2) pair. Runs and segments are counted first, so what follows works on one row per run and segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skumap.functions.prices import parse_price_decimal
from skumap.operators.insights import L1, L2, PRICE, categorised
from skumap.operators.quantiles import exact_quantiles
from skumap.operators.rules import PRODUCTION_RULES, apply_rule_sets
from skumap.sources.run_store import store_runs

SEGMENT = [L1, L2]
SKETCH_SIZE = 2048  # a quantile's rank is then off by about a thousandth of the rows


def run_vs_market(export: DataFrame) -> DataFrame:
    """Share and mean price of every market segment in every run, beside those in all runs together.

    Segments a run lacks are listed too, so the result has a row for each pair; the segments, at most
    the classes of the taxonomy, are sent to all tasks.
    """
    counts = categorised(export).groupBy("run_id", *SEGMENT).agg(F.count(F.lit(1)).alias("n"), F.sum(PRICE).alias("price"), F.count(PRICE).alias("priced"))
    mean = F.try_divide(F.sum("price"), F.sum("priced"))
    everything = Window.partitionBy()
    market = counts.groupBy(*SEGMENT).agg(F.sum("n").alias("n"), mean.alias("market_avg_price"))
    market = market.select(*SEGMENT, "market_avg_price", (F.col("n") / F.sum("n").over(everything)).alias("market_share"))
    runs = counts.groupBy("run_id").agg(F.sum("n").alias("all_products"))
    own = counts.select("run_id", *SEGMENT, "n", F.try_divide("price", "priced").alias("run_avg_price"))
    both = runs.crossJoin(F.broadcast(market)).join(own, ["run_id", *SEGMENT], "left").withColumn("run_products", F.coalesce("n", F.lit(0)).cast("bigint"))
    share = F.col("run_products") / F.col("all_products")
    return both.select(
        "run_id", *SEGMENT, "run_products", share.alias("run_share"), "market_share", (share / F.col("market_share")).alias("representation"), "run_avg_price", "market_avg_price"
    )


def segment_price_trends(export: DataFrame, uploads: DataFrame) -> DataFrame:
    """Products and mean price of each segment by month of upload, and the mean relative to the segment's first month."""
    months = uploads.select(F.col("upload_id").alias("run_id"), F.trunc("uploaded_at", "month").alias("month"))
    priced = categorised(export).where(F.col(PRICE).isNotNull()).groupBy("run_id", *SEGMENT).agg(F.count(F.lit(1)).alias("n"), F.sum(PRICE).alias("price"))
    monthly = priced.join(months, "run_id").groupBy(*SEGMENT, "month").agg(F.sum("n").alias("product_count"), (F.sum("price") / F.sum("n")).alias("avg_price"))
    first = F.first("avg_price").over(Window.partitionBy(*SEGMENT).orderBy("month"))
    return monthly.withColumn("price_index", F.try_divide("avg_price", first))


def price_outliers(export: DataFrame, reach: float = 3.0) -> DataFrame:
    """Rows priced more than ``reach`` interquartile ranges outside the quartiles of their segment.

    Prices that differ from a limit by no more than rounding are inside.
    """
    priced = categorised(export).where(F.col(PRICE).isNotNull())
    counts = priced.groupBy(*SEGMENT, PRICE).agg(F.count(F.lit(1)).alias("n"))
    limits = exact_quantiles(counts, SEGMENT, PRICE, "n", {"q1": 0.25, "median_price": 0.5, "q3": 0.75})
    spread = reach * (F.col("q3") - F.col("q1"))
    limits = limits.select(*SEGMENT, "median_price", (F.col("q1") - spread).alias("low_limit"), (F.col("q3") + spread).alias("high_limit"))
    rounding = 1e-12 * (F.abs("low_limit") + F.abs("high_limit") + F.abs(PRICE))
    outside = (F.col(PRICE) < F.col("low_limit") - rounding) | (F.col(PRICE) > F.col("high_limit") + rounding)
    return priced.join(limits, SEGMENT).where(outside).select("run_id", "product_id", "product_name", *SEGMENT, PRICE, "median_price", "low_limit", "high_limit")


def store_price_summaries(export: DataFrame, root: str) -> None:
    """Store a small price summary of every run in the export, replacing those of the same runs only.

    Per category it has the number of prices, their least, greatest and sum, and a sketch of their distribution.
    """
    priced = categorised(export).where(F.col(PRICE).isNotNull())
    summary = priced.groupBy("run_id", L1).agg(
        F.count(F.lit(1)).alias("priced_rows"), F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price"), F.sum(PRICE).alias("total"),
        F.kll_sketch_agg_double(PRICE, F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    store_runs(summary, root)


def market_price_history(spark: SparkSession, root: str, uploads: DataFrame) -> DataFrame:
    """Prices of every category in each run and all earlier ones, from the stored summaries alone.

    Runs are in the order of their uploads. Categories that a run lacks are carried on from earlier runs.
    Quartiles are approximate, see ``SKETCH_SIZE``.
    """
    stored = spark.read.parquet(root).withColumn("run_id", F.col("run_id").cast("bigint"))
    stored = stored.join(uploads.select(F.col("upload_id").alias("run_id"), "uploaded_at"), "run_id")
    runs, categories = stored.select("run_id", "uploaded_at").distinct(), stored.select(L1).distinct()
    # A row for each run and category is what is asked for; categories are the top level of a taxonomy.
    each = runs.crossJoin(F.broadcast(categories)).join(stored.drop("uploaded_at"), ["run_id", L1], "left")
    so_far = Window.partitionBy(L1).orderBy("uploaded_at", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = each.select(
        "run_id", L1, F.sum("priced_rows").over(so_far).alias("priced_rows"), F.min("min_price").over(so_far).alias("min_price"), F.max("max_price").over(so_far).alias("max_price"),
        F.sum("total").over(so_far).alias("total"), F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"),
    ).where("priced_rows > 0")
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75))]
    return history.select("run_id", L1, "priced_rows", "min_price", "max_price", (F.col("total") / F.col("priced_rows")).alias("avg_price"), *quartiles)


def brand_discounts(listings: DataFrame) -> DataFrame:
    """Exact list and offer totals, and the discount they make, per brand and rule-tagged department.

    Each product counts once, by its latest line, if both its prices are above 0 and it has a brand. Brands are told apart
    without letter case and outer spaces.
    """
    latest = F.max(F.struct("ingested_at", "upload_id", "line_no", "product_name", "brand", "actual_price", "discounted_price"))
    products = listings.where("product_id IS NOT NULL").groupBy("product_id").agg(latest.alias("latest")).select("latest.*")
    tagged = apply_rule_sets(products, {"department": PRODUCTION_RULES["rule_based_clientb_department"]})
    priced = tagged.select(
        F.lower(F.trim("brand")).alias("brand"), "department", parse_price_decimal("actual_price").alias("list"), parse_price_decimal("discounted_price").alias("offer")
    ).where("brand != '' AND list > 0 AND offer > 0")
    totals = priced.groupBy("brand", "department").agg(F.count(F.lit(1)).alias("product_count"), F.sum("list").alias("list_total"), F.sum("offer").alias("offer_total"))
    totals = totals.withColumns({c: F.col(c).cast("decimal(38,9)") for c in ("list_total", "offer_total")})
    return totals.withColumn("discount_share", 1 - F.col("offer_total").cast("double") / F.col("list_total").cast("double"))
