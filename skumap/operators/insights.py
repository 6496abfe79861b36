"""Market analysis of a tagged catalog: counts, prices, shares and report facts.

Input is a tagged export with its *export levels* (:func:`export_levels`):
the predicted client A path split at most twice into ``cat_level_1..3`` and
the price re-parsed, unparseable prices kept as null. Every analysis accepts
extra grouping ``keys`` (such as ``("run_id",)``) so the same code serves a
whole catalog and each tagging run separately.

Scale notes. All product-level work is a single aggregation whose partial
stage runs map-side, so a category holding a large share of rows (one holds
two fifths in practice) collapses to one partial row per task before the
shuffle. Exact medians and quartiles come from counts of price bands first
(:mod:`skumap.operators.quantiles`), so no task holds all prices of a hot group. Windows (ranks, shares) only ever sort category-level aggregates.
Broadcasts are used only for top-k category lists and the density grid,
whose sizes are bounded by ``k`` and ``k * points``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumap.functions.paths import path_level, split_tagged_path
from skumap.functions.prices import parse_price, price_band, round_money
from skumap.operators.cleaning import check_columns
from skumap.operators.quantiles import exact_quantiles

L1, L2, L3 = "cat_level_1", "cat_level_2", "cat_level_3"
PRICE = "actual_price"
ABSENT_LEVEL = "N/A"
EXPORT_COLUMNS = ("run_id", "product_id", "product_name", PRICE, "predicted_clienta_category", L1, L2, L3)
PRICE_BANDS = ("Value", "Mid-Range", "Premium")


def path_levels(df: DataFrame, path_col: str = "predicted_clienta_category") -> DataFrame:
    """Split the predicted path into three levels.

    Level 3 keeps any deeper remainder; absent levels 2 and 3 are ``N/A``; a
    null path has a null level 1. A missing path column is an error.
    """
    parts = split_tagged_path(check_columns(df, [path_col])[path_col])
    return df.withColumns(
        {
            L1: path_level(parts, 0),
            L2: F.coalesce(path_level(parts, 1), F.lit(ABSENT_LEVEL)),
            L3: F.coalesce(path_level(parts, 2), F.lit(ABSENT_LEVEL)),
        }
    )


def export_levels(df: DataFrame, path_col: str = "predicted_clienta_category") -> DataFrame:
    """An export with its path split into levels and its price text parsed again. No row is dropped."""
    return path_levels(df.withColumn(PRICE, parse_price(PRICE)), path_col)


def read_tagged_export(df: DataFrame) -> DataFrame:
    return export_levels(df).select(*EXPORT_COLUMNS)


def categorised(df: DataFrame) -> DataFrame:
    """Rows that have a level 1; every grouped analysis starts here."""
    return df.where(F.col(L1).isNotNull())


def _ranked(df: DataFrame, order: list[Column], keys=(), name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def catalog_size(df: DataFrame, keys=()) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_products"))


def hierarchy_counts(df: DataFrame, keys=()) -> DataFrame:
    return categorised(df).groupBy(*keys, L1, L2, L3).agg(F.count(F.lit(1)).alias("product_count"))


def hierarchy_rollup(df: DataFrame, keys=()) -> DataFrame:
    """Every node with depth and subtree count, from the level-3 counts.

    The leaf counts are emitted once per depth and summed again, which is the
    rollup without its grand total; it runs on the small counts table.
    """
    counts = hierarchy_counts(df, keys)
    null = F.lit(None).cast("string")
    nodes = F.array(
        F.struct(F.lit(1).alias("depth"), F.col(L1).alias(L1), null.alias(L2), null.alias(L3)),
        F.struct(F.lit(2).alias("depth"), F.col(L1).alias(L1), F.col(L2).alias(L2), null.alias(L3)),
        F.struct(F.lit(3).alias("depth"), F.col(L1).alias(L1), F.col(L2).alias(L2), F.col(L3).alias(L3)),
    )
    return (
        counts.select(*keys, "product_count", F.inline(nodes))
        .groupBy(*keys, "depth", L1, L2, L3)
        .agg(F.sum("product_count").alias("product_count"))
    )


def opportunity_matrix(df: DataFrame, keys=()) -> DataFrame:
    """Mean price and count of named products per (level 1, level 2)."""
    return categorised(df).groupBy(*keys, L1, L2).agg(
        F.avg(PRICE).alias("avg_price"),
        F.count("product_name").alias("product_count"),
    )


def notable_segments(matrix: DataFrame, above: int = 5) -> DataFrame:
    """Segments large enough to label on the chart: more than ``above`` products."""
    return matrix.where(F.col("product_count") > above)


def price_stats(df: DataFrame, keys=()) -> DataFrame:
    """Mean, exact median, min, max (rounded to paise) and count of prices."""
    stats = categorised(df).groupBy(*keys, L1).agg(
        F.avg(PRICE).alias("mean_price"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        F.count(PRICE).alias("price_count"),
    )
    stats = _with_price_quantiles(stats, _price_counts(df, keys), [*keys, L1], {"median_price": 0.5})
    return stats.select(
        *keys,
        L1,
        *[round_money(c).alias(c) for c in ("mean_price", "median_price", "min_price", "max_price")],
        "price_count",
    )


def _price_counts(df: DataFrame, keys=()) -> DataFrame:
    return categorised(df).groupBy(*keys, L1, PRICE).agg(F.count(F.lit(1)).alias("__n"))


def _with_price_quantiles(stats: DataFrame, counts: DataFrame, group: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Add exact quantiles of the prices in ``counts`` (rows ``__n`` per price) to one row per group."""
    return stats.join(exact_quantiles(counts, group, PRICE, "__n", quantiles), group, "left")


def category_counts(df: DataFrame, keys=()) -> DataFrame:
    return categorised(df).groupBy(*keys, L1).agg(F.count(F.lit(1)).alias("product_count"))


def largest_categories(df: DataFrame, k: int = 5, keys=()) -> DataFrame:
    """The ``k`` level-1 categories with most rows, ranked (ties by name)."""
    ranked = _ranked(category_counts(df, keys), [F.desc("product_count"), F.asc(L1)], keys)
    return ranked.where(F.col("rank") <= k)


def category_share(df: DataFrame, keys=()) -> DataFrame:
    """Rank, share and cumulative share of rows per level-1 category."""
    counts = category_counts(df, keys)
    order = [F.desc("product_count"), F.asc(L1)]
    whole = Window.partitionBy(*keys)
    running = (Window.partitionBy(*keys) if keys else Window).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("product_count").over(whole)
    return _ranked(counts, order, keys).select(
        *keys,
        L1,
        "product_count",
        "rank",
        (F.col("product_count") / total).alias("share"),
        (F.sum("product_count").over(running) / total).alias("cumulative_share"),
    )


def volume_class(shares: DataFrame, niche_below: float = 0.05) -> DataFrame:
    """High-volume or niche by share of rows."""
    return shares.select(
        L1,
        "share",
        F.when(F.col("share") < niche_below, F.lit("niche")).otherwise(F.lit("high_volume")).alias("volume_class"),
    )


def category_mean_price(df: DataFrame, keys=()) -> DataFrame:
    """Unrounded mean price per category in the mean-price order (highest
    first, ties by name, null means last)."""
    means = categorised(df).groupBy(*keys, L1).agg(F.avg(PRICE).alias("avg_price"))
    return _ranked(means, [F.desc_nulls_last("avg_price"), F.asc(L1)], keys)


def highest_priced(mean_prices: DataFrame, k: int = 5) -> DataFrame:
    return mean_prices.where(F.col("rank") <= k)


def lowest_priced(mean_prices: DataFrame, k: int = 5, keys=()) -> DataFrame:
    """The last ``k`` categories of the mean-price order, still descending;
    rank is the position among them."""
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    skipped = F.greatest(size - k, F.lit(0))
    cols = [c for c in mean_prices.columns if c != "rank"]
    return (
        mean_prices.withColumn("__skip", skipped)
        .where(F.col("rank") > F.col("__skip"))
        .select(*cols, (F.col("rank") - F.col("__skip")).cast("int").alias("rank"))
    )


def top_segments(matrix: DataFrame, k: int = 15, keys=()) -> DataFrame:
    """The ``k`` largest segments with prices rounded to paise."""
    ranked = _ranked(matrix, [F.desc("product_count"), F.asc(L1), F.asc(L2)], keys)
    return ranked.where(F.col("rank") <= k).withColumn("avg_price", round_money("avg_price"))


def price_positioning(df: DataFrame) -> DataFrame:
    """Tier of each category's mean price and its mean-minus-median gap."""
    stats = (
        categorised(df)
        .groupBy(L1)
        .agg(F.avg(PRICE).alias("mean_price"), F.count(PRICE).alias("n"))
        .where(F.col("n") > 0)
    )
    stats = _with_price_quantiles(stats, _price_counts(df), [L1], {"median_price": 0.5})
    positioned = stats.select(
        L1,
        "mean_price",
        "median_price",
        price_band("mean_price").alias("price_tier"),
        (F.col("mean_price") - F.col("median_price")).alias("mean_minus_median"),
    )
    return _ranked(positioned, [F.desc("mean_price"), F.asc(L1)], name="price_rank")


def white_space(matrix: DataFrame) -> DataFrame:
    """Segments with a below-median count and an above-median mean price.

    Both medians are exact over the priced segments; the window spans the
    segment table, which has one row per (level 1, level 2).
    """
    priced = matrix.where(F.col("avg_price").isNotNull())
    everything = Window.partitionBy()
    flagged = priced.withColumns(
        {
            "__count_median": F.median("product_count").over(everything),
            "__price_median": F.median("avg_price").over(everything),
        }
    )
    return flagged.where(
        (F.col("product_count") < F.col("__count_median")) & (F.col("avg_price") > F.col("__price_median"))
    ).select(L1, L2, "product_count", "avg_price")


def price_band_gaps(df: DataFrame, thin_below: float = 0.1) -> DataFrame:
    """Share of each category's priced rows in each band, empty bands included.

    One aggregation counts all three bands at once; the bands are then
    unpivoted, so no join with a band table is needed.
    """
    band = price_band(PRICE)
    counts = (
        categorised(df)
        .where(F.col(PRICE).isNotNull())
        .groupBy(L1)
        .agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(band == b).alias(f"__b{i}") for i, b in enumerate(PRICE_BANDS)])
    )
    bands = F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"__b{i}").alias("band_rows")) for i, b in enumerate(PRICE_BANDS)])
    share = F.col("band_rows") / F.col("__rows")
    return counts.select(L1, "__rows", F.inline(bands)).select(
        L1, "band", "band_rows", share.alias("share"), (share < thin_below).alias("thin")
    )


def category_price_ladder(df: DataFrame, tier: str = "predicted_clientb_price_tier") -> DataFrame:
    """Share of each category's products in each tier, beside the tier of its mean price.

    All three tiers are listed, empty ones too, and any other value that occurs.
    Windows run over one row per category and tier.
    """
    counts = categorised(df).groupBy(L1, F.col(tier).alias("tier")).agg(
        F.count(F.lit(1)).alias("product_count"), F.sum(PRICE).alias("__sum"), F.count(PRICE).alias("__priced")
    )
    listed = F.explode(F.array(*[F.lit(b) for b in PRICE_BANDS]))
    empty = counts.select(L1).distinct().select(L1, listed, F.lit(0), F.lit(None).cast("double"), F.lit(0))
    ladder = counts.union(empty).groupBy(L1, "tier").agg(*[F.sum(c).alias(c) for c in ("product_count", "__sum", "__priced")])
    whole = Window.partitionBy(L1)
    mean = F.try_divide(F.sum("__sum").over(whole), F.sum("__priced").over(whole))
    share = F.col("product_count") / F.sum("product_count").over(whole)
    return ladder.select(L1, "tier", "product_count", share.alias("share"), price_band(mean).alias("mean_price_tier"))


def tagged_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by product id, then run id; rows tied on both are
    ordered by their remaining columns so the cut is reproducible."""
    rest = [c for c in ("product_name", PRICE, "predicted_clienta_category") if c in df.columns]
    return df.orderBy("product_id", "run_id", *[F.asc_nulls_first(c) for c in rest]).limit(n)


def price_quartiles(df: DataFrame, k: int = 5) -> DataFrame:
    """Exact linear-interpolation quartiles for the ``k`` largest categories."""
    top = largest_categories(df, k).select(L1, F.col("rank").alias("category_rank"))
    counts = _price_counts(df).join(F.broadcast(top), L1, "left_semi")
    return _with_price_quantiles(top, counts, [L1], {"q1": 0.25, "q2": 0.5, "q3": 0.75})


def price_quartiles_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles for every category (rank error about 1/accuracy)."""
    q = F.percentile_approx(PRICE, [0.25, 0.5, 0.75], accuracy)
    return (
        categorised(df)
        .groupBy(L1)
        .agg(F.count(PRICE).alias("priced_rows"), q.alias("__q"))
        .where(F.col("priced_rows") > 0)
        .select(L1, "priced_rows", *[F.col("__q")[i].alias(f"q{i + 1}") for i in range(3)])
    )


def price_density(df: DataFrame, k: int = 5, points: int = 100) -> DataFrame:
    """Gaussian kernel density of price for the ``k`` largest categories.

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``, over ``points``
    evenly spaced prices from ``min - 2h`` to ``max + 2h``. Rows are first
    counted per distinct (category, price), so the kernel is evaluated once
    per distinct price and grid point and the work does not grow with
    repeated prices. The grid (at most ``k * points`` rows) is broadcast.
    """
    top = largest_categories(df, k).select(L1)
    priced = categorised(df).where(F.col(PRICE).isNotNull()).join(F.broadcast(top), L1, "left_semi")
    stats = (
        priced.groupBy(L1)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp(PRICE).alias("sd"),
            F.min(PRICE).alias("lo"),
            F.max(PRICE).alias("hi"),
        )
        .where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", F.col("sd") * F.pow(F.col("n"), F.lit(-0.2)))
    )
    start = F.col("lo") - 2 * F.col("h")
    step = (F.col("hi") - F.col("lo") + 4 * F.col("h")) / (points - 1)
    grid = stats.select(L1, "n", "h", start.alias("__start"), step.alias("__step"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")).select(
        L1, "n", "h", "point_index", (F.col("__start") + F.col("point_index") * F.col("__step")).alias("price")
    )
    values = priced.groupBy(L1, F.col(PRICE).alias("__v")).agg(F.count(F.lit(1)).alias("__w"))
    z = (F.col("price") - F.col("__v")) / F.col("h")
    kernel = F.col("__w") * F.exp(-0.5 * z * z)
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (
        values.join(F.broadcast(grid), L1)
        .groupBy(L1, "point_index", "price", "n", "h")
        .agg(F.sum(kernel).alias("__k"))
        .select(L1, F.col("point_index").cast("int").alias("point_index"), "price", (F.col("__k") / norm).alias("density"))
    )


def segment_prices(df: DataFrame, keys=()) -> DataFrame:
    """Rows per (category, segment, price), with how many carry a name.

    Every figure of the report derives from this one pre-aggregate: a single
    scan and shuffle of the export, after which the parts work on distinct
    prices per segment rather than on rows.
    """
    return categorised(df).groupBy(*keys, L1, L2, PRICE).agg(
        F.count(F.lit(1)).alias("__n"), F.count("product_name").alias("__named")
    )


def _weighted_price_stats(base: DataFrame, group: list[str]) -> DataFrame:
    priced_n = F.when(F.col(PRICE).isNotNull(), F.col("__n"))
    return base.groupBy(*group).agg(
        (F.sum(F.col(PRICE) * F.col("__n")) / F.sum(priced_n)).alias("avg_price"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        F.coalesce(F.sum(priced_n), F.lit(0)).cast("bigint").alias("price_count"),
        F.sum("__n").alias("product_count"),
        F.sum("__named").alias("named_count"),
    )


def report_facts(df: DataFrame, keys=()) -> DataFrame:
    """Every figure of the market report as one row (per ``keys``) of ordered arrays.

    All parts come from one (category, segment, price) pre-aggregate, are
    tagged with their position, and are gathered by one aggregation over their
    union, so no part is joined to another and the export is scanned once for
    the parts plus once for the row total.
    """
    base = segment_prices(df, keys)
    categories = _with_price_quantiles(_weighted_price_stats(base, [*keys, L1]), base, [*keys, L1], {"median_price": 0.5})
    segments = _weighted_price_stats(base, [*keys, L1, L2]).select(
        *keys, L1, L2, "avg_price", F.col("named_count").alias("product_count")
    )
    top = _ranked(categories.select(*keys, L1, "product_count"), [F.desc("product_count"), F.asc(L1)], keys).where(F.col("rank") <= 10)
    stats = _ranked(
        categories.select(
            *keys,
            L1,
            *[round_money(c).alias(n) for c, n in (("avg_price", "mean_price"), ("median_price", "median_price"), ("min_price", "min_price"), ("max_price", "max_price"))],
            "price_count",
        ),
        [F.asc(L1)],
        keys,
    )
    means = _ranked(categories.select(*keys, L1, "avg_price"), [F.desc_nulls_last("avg_price"), F.asc(L1)], keys)
    segs = top_segments(segments, 15, keys)
    high = highest_priced(means, 5)
    low = lowest_priced(means, 5, keys)

    def part(frame: DataFrame, name: str, payload: list[str]) -> DataFrame:
        return frame.select(*keys, F.lit(name).alias("__part"), F.col("rank").alias("__ord"), F.struct(*payload).alias(f"__{name}"))

    parts = [
        catalog_size(df, keys).select(*keys, F.lit("total").alias("__part"), "total_products"),
        part(top, "top_categories", [L1, "product_count"]),
        part(stats, "price_stats", [L1, "mean_price", "median_price", "min_price", "max_price", "price_count"]),
        part(segs, "top_segments", [L1, L2, "avg_price", "product_count"]),
        part(high, "highest_priced", [L1, "avg_price"]),
        part(low, "lowest_priced", [L1, "avg_price"]),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)

    def gathered(name: str) -> Column:
        pairs = F.collect_list(F.when(F.col("__part") == name, F.struct(F.col("__ord").alias("o"), F.col(f"__{name}").alias("v"))))
        return F.transform(F.array_sort(pairs), lambda s: s["v"]).alias(name)

    names = ["top_categories", "price_stats", "top_segments", "highest_priced", "lowest_priced"]
    return union.groupBy(*keys).agg(
        F.coalesce(F.max("total_products"), F.lit(0)).cast("bigint").alias("total_products"), *[gathered(n) for n in names]
    )
