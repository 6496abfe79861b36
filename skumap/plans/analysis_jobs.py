"""Market-analysis jobs over an earlier run's tagged export (``tagged_exports``).

Each job reads the export, derives the export levels once and applies one
operator of :mod:`skumap.operators.insights`. Per-run variants pass
``keys=("run_id",)`` to the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skumap.operators import insights as ins
from skumap.plans.sql_parts import EXPORT_LEVELS_SQL
from skumap.sources.tables import read_table

RUN = ("run_id",)


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagged export with export levels and re-parsed prices."""
    return ins.read_tagged_export(read_table(spark, data_dir, "tagged_exports"))


def read_tagged_export(spark, data_dir):
    """Read an earlier run's export for analysis: split path, re-parse price."""
    return export(spark, data_dir)


def catalog_size(spark, data_dir):
    """All rows of the export: the report's headline figure."""
    return ins.catalog_size(read_table(spark, data_dir, "tagged_exports"))


def hierarchy_counts(spark, data_dir):
    """Products per full (level 1, level 2, level 3) path."""
    return ins.hierarchy_counts(export(spark, data_dir))


def hierarchy_rollup(spark, data_dir):
    """Every node of the hierarchy with its depth and subtree count."""
    return ins.hierarchy_rollup(export(spark, data_dir))


def opportunity_matrix(spark, data_dir):
    """Mean price and named-product count per (level 1, level 2)."""
    return ins.opportunity_matrix(export(spark, data_dir))


def notable_segments(spark, data_dir):
    """Opportunity-matrix segments with more than five products."""
    return ins.notable_segments(ins.opportunity_matrix(export(spark, data_dir)))


def price_stats(spark, data_dir):
    """Rounded mean, median, min, max and count of prices per category."""
    return ins.price_stats(export(spark, data_dir))


def category_share(spark, data_dir):
    """Rank, share and cumulative share per level-1 category."""
    return ins.category_share(export(spark, data_dir))


def volume_class(spark, data_dir):
    """High-volume or niche categories by share."""
    return ins.volume_class(ins.category_share(export(spark, data_dir)))


def price_positioning(spark, data_dir):
    """Price tier of each category's mean, and mean minus median."""
    return ins.price_positioning(export(spark, data_dir))


def white_space(spark, data_dir):
    """Few-product, high-price segments."""
    return ins.white_space(ins.opportunity_matrix(export(spark, data_dir)))


def price_band_gaps(spark, data_dir):
    """Band shares per category with thin bands flagged."""
    return ins.price_band_gaps(export(spark, data_dir))


def category_price_ladder(spark, data_dir):
    """Share of products per category and tier, beside the tier of the mean price."""
    return ins.category_price_ladder(ins.export_levels(read_table(spark, data_dir, "tagged_exports")))


def tagged_preview(spark, data_dir):
    """First five export rows by product id and run id."""
    return ins.tagged_preview(export(spark, data_dir))


def run_hierarchy_counts(spark, data_dir):
    """Hierarchy counts per tagging run."""
    return ins.hierarchy_counts(export(spark, data_dir), RUN)


def run_category_share(spark, data_dir):
    """Category ranks and shares per tagging run."""
    return ins.category_share(export(spark, data_dir), RUN)


def run_report_facts(spark, data_dir):
    """The report's figures per tagging run, one row per run."""
    return ins.report_facts(export(spark, data_dir), RUN)


def report_facts(spark, data_dir):
    """Every figure of the market report in one row of ordered arrays."""
    return ins.report_facts(export(spark, data_dir))


def price_quartiles_approx(spark, data_dir):
    """Approximate quartiles of price for every category."""
    return ins.price_quartiles_approx(export(spark, data_dir))


def price_quartiles(spark, data_dir):
    """Exact quartiles of price for the five largest categories."""
    return ins.price_quartiles(export(spark, data_dir))


def price_density(spark, data_dir):
    """Kernel density of price for the five largest categories."""
    return ins.price_density(export(spark, data_dir))


def category_mean_price(spark, data_dir):
    """Mean price per category in the mean-price order."""
    return ins.category_mean_price(export(spark, data_dir))


def largest_categories(spark, data_dir):
    """The five categories with most rows."""
    return ins.largest_categories(export(spark, data_dir), 5)


def top_category_counts(spark, data_dir):
    """The ten categories with most rows."""
    return ins.largest_categories(export(spark, data_dir), 10)


def top_segments(spark, data_dir):
    """The fifteen largest segments with rounded mean prices."""
    return ins.top_segments(ins.opportunity_matrix(export(spark, data_dir)))


def highest_priced_categories(spark, data_dir):
    """The five categories with the highest mean price."""
    return ins.highest_priced(ins.category_mean_price(export(spark, data_dir)))


def lowest_priced_categories(spark, data_dir):
    """The five categories at the bottom of the mean-price order."""
    return ins.lowest_priced(ins.category_mean_price(export(spark, data_dir)))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return.
# ---------------------------------------------------------------------------

_E = f"e AS ({EXPORT_LEVELS_SQL}), c AS (SELECT * FROM e WHERE cat_level_1 IS NOT NULL)"

READ_TAGGED_EXPORT_SQL = f"WITH {_E} SELECT * FROM e"

CATALOG_SIZE_SQL = "SELECT count(*) AS total_products FROM tagged_exports"

HIERARCHY_COUNTS_SQL = f"""WITH {_E}
SELECT cat_level_1, cat_level_2, cat_level_3, count(*) AS product_count FROM c GROUP BY ALL"""

RUN_HIERARCHY_COUNTS_SQL = f"""WITH {_E}
SELECT run_id, cat_level_1, cat_level_2, cat_level_3, count(*) AS product_count FROM c GROUP BY ALL"""

HIERARCHY_ROLLUP_SQL = f"""WITH {_E}
SELECT 1::INTEGER AS depth, cat_level_1, NULL::VARCHAR AS cat_level_2, NULL::VARCHAR AS cat_level_3, count(*) AS product_count FROM c GROUP BY cat_level_1
UNION ALL
SELECT 2, cat_level_1, cat_level_2, NULL, count(*) FROM c GROUP BY cat_level_1, cat_level_2
UNION ALL
SELECT 3, cat_level_1, cat_level_2, cat_level_3, count(*) FROM c GROUP BY cat_level_1, cat_level_2, cat_level_3"""

_MATRIX = "SELECT cat_level_1, cat_level_2, avg(actual_price) AS avg_price, count(product_name) AS product_count FROM c GROUP BY ALL"

OPPORTUNITY_MATRIX_SQL = f"WITH {_E} {_MATRIX}"

NOTABLE_SEGMENTS_SQL = f"WITH {_E} SELECT * FROM ({_MATRIX}) WHERE product_count > 5"


def _money(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


PRICE_STATS_SQL = f"""WITH {_E}
SELECT cat_level_1, {_money('avg(actual_price)')} AS mean_price, {_money('median(actual_price)')} AS median_price,
       {_money('min(actual_price)')} AS min_price, {_money('max(actual_price)')} AS max_price, count(actual_price) AS price_count
FROM c GROUP BY cat_level_1"""

_SHARE = """
SELECT {keys} cat_level_1, count(*) AS product_count,
       CAST(row_number() OVER (PARTITION BY {pk} ORDER BY count(*) DESC, cat_level_1) AS INTEGER) AS rank,
       count(*) / sum(count(*)) OVER (PARTITION BY {pk}) AS share,
       sum(count(*)) OVER (PARTITION BY {pk} ORDER BY count(*) DESC, cat_level_1 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(count(*)) OVER (PARTITION BY {pk}) AS cumulative_share
FROM c GROUP BY {keys} cat_level_1"""

CATEGORY_SHARE_SQL = f"WITH {_E} " + _SHARE.format(keys="", pk="1")
RUN_CATEGORY_SHARE_SQL = f"WITH {_E} " + _SHARE.format(keys="run_id,", pk="run_id")

VOLUME_CLASS_SQL = f"""WITH {_E}, s AS ({_SHARE.format(keys="", pk="1")})
SELECT cat_level_1, share, CASE WHEN share < 0.05 THEN 'niche' ELSE 'high_volume' END AS volume_class FROM s"""

PRICE_POSITIONING_SQL = f"""WITH {_E}, m AS (
  SELECT cat_level_1, avg(actual_price) AS mean_price, median(actual_price) AS median_price
  FROM c GROUP BY cat_level_1 HAVING count(actual_price) > 0)
SELECT cat_level_1, mean_price, median_price,
       CASE WHEN mean_price < 2000 THEN 'Value' WHEN mean_price BETWEEN 2000 AND 8000 THEN 'Mid-Range' WHEN mean_price > 8000 THEN 'Premium' END AS price_tier,
       mean_price - median_price AS mean_minus_median,
       CAST(row_number() OVER (ORDER BY mean_price DESC, cat_level_1) AS INTEGER) AS price_rank
FROM m"""

WHITE_SPACE_SQL = f"""WITH {_E}, m AS ({_MATRIX}), p AS (SELECT * FROM m WHERE avg_price IS NOT NULL),
  med AS (SELECT median(product_count) AS mc, median(avg_price) AS mp FROM p)
SELECT cat_level_1, cat_level_2, product_count, avg_price FROM p, med WHERE product_count < mc AND avg_price > mp"""

PRICE_BAND_GAPS_SQL = f"""WITH {_E},
  b AS (SELECT cat_level_1, CASE WHEN actual_price < 2000 THEN 'Value' WHEN actual_price <= 8000 THEN 'Mid-Range' ELSE 'Premium' END AS band
        FROM c WHERE actual_price IS NOT NULL),
  cats AS (SELECT cat_level_1, count(*) AS n FROM b GROUP BY 1),
  bands AS (SELECT unnest(['Value', 'Mid-Range', 'Premium']) AS band),
  cnt AS (SELECT cat_level_1, band, count(*) AS k FROM b GROUP BY ALL)
SELECT cats.cat_level_1, bands.band, coalesce(cnt.k, 0) AS band_rows, coalesce(cnt.k, 0) / cats.n AS share,
       coalesce(cnt.k, 0) / cats.n < 0.1 AS thin
FROM cats CROSS JOIN bands LEFT JOIN cnt ON cnt.cat_level_1 = cats.cat_level_1 AND cnt.band = bands.band"""

TAGGED_PREVIEW_SQL = f"""WITH {_E} SELECT * FROM e
ORDER BY product_id, run_id, product_name NULLS FIRST, actual_price NULLS FIRST, predicted_clienta_category NULLS FIRST LIMIT 5"""

_MEANS = """SELECT {keys} cat_level_1, avg(actual_price) AS avg_price,
  CAST(row_number() OVER (PARTITION BY {pk} ORDER BY avg(actual_price) DESC NULLS LAST, cat_level_1) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY {pk}) AS n_cat
FROM c GROUP BY {keys} cat_level_1"""

CATEGORY_MEAN_PRICE_SQL = f"WITH {_E} SELECT cat_level_1, avg_price, rank FROM ({_MEANS.format(keys='', pk='1')})"
HIGHEST_PRICED_CATEGORIES_SQL = f"WITH {_E} SELECT cat_level_1, avg_price, rank FROM ({_MEANS.format(keys='', pk='1')}) WHERE rank <= 5"
LOWEST_PRICED_CATEGORIES_SQL = f"""WITH {_E}
SELECT cat_level_1, avg_price, CAST(rank - greatest(n_cat - 5, 0) AS INTEGER) AS rank
FROM ({_MEANS.format(keys='', pk='1')}) WHERE rank > n_cat - 5"""

_TOPK = """SELECT {keys} cat_level_1, count(*) AS product_count,
  CAST(row_number() OVER (PARTITION BY {pk} ORDER BY count(*) DESC, cat_level_1) AS INTEGER) AS rank
FROM c GROUP BY {keys} cat_level_1"""

LARGEST_CATEGORIES_SQL = f"WITH {_E} SELECT * FROM ({_TOPK.format(keys='', pk='1')}) WHERE rank <= 5"
TOP_CATEGORY_COUNTS_SQL = f"WITH {_E} SELECT * FROM ({_TOPK.format(keys='', pk='1')}) WHERE rank <= 10"

_SEGS = """SELECT {keys} cat_level_1, cat_level_2, avg(actual_price) AS avg_price, count(product_name) AS product_count,
  CAST(row_number() OVER (PARTITION BY {pk} ORDER BY count(product_name) DESC, cat_level_1, cat_level_2) AS INTEGER) AS rank
FROM c GROUP BY {keys} cat_level_1, cat_level_2"""

TOP_SEGMENTS_SQL = f"""WITH {_E}
SELECT cat_level_1, cat_level_2, {_money('avg_price')} AS avg_price, product_count, rank
FROM ({_SEGS.format(keys='', pk='1')}) WHERE rank <= 15"""

PRICE_QUARTILES_SQL = f"""WITH {_E}, top AS ({_TOPK.format(keys='', pk='1')})
SELECT c.cat_level_1, top.rank AS category_rank,
       quantile_cont(actual_price, 0.25) AS q1, quantile_cont(actual_price, 0.5) AS q2, quantile_cont(actual_price, 0.75) AS q3
FROM c JOIN top ON top.cat_level_1 = c.cat_level_1 AND top.rank <= 5
GROUP BY c.cat_level_1, top.rank"""

PRICE_DENSITY_SQL = f"""WITH {_E}, top AS ({_TOPK.format(keys='', pk='1')}),
  v AS (SELECT c.cat_level_1, actual_price AS x FROM c JOIN top USING (cat_level_1) WHERE top.rank <= 5 AND actual_price IS NOT NULL),
  s AS (SELECT cat_level_1, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
        FROM v GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(x) > 0),
  g AS (SELECT cat_level_1, n, h, i AS point_index, lo - 2 * h + i * ((hi - lo + 4 * h) / 99) AS price
        FROM s, range(0, 100) t(i))
SELECT g.cat_level_1, CAST(g.point_index AS INTEGER) AS point_index, g.price,
       sum(exp(-0.5 * ((g.price - v.x) / g.h) ^ 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (cat_level_1)
GROUP BY g.cat_level_1, g.point_index, g.price, g.n, g.h"""


def _report_sql(keys: str, pk: str, select_keys: str, join: str) -> str:
    return f"""WITH {_E},
  tot AS (SELECT {keys} count(*) AS total_products FROM e GROUP BY ALL),
  top AS (SELECT * FROM ({_TOPK.format(keys=keys, pk=pk)}) WHERE rank <= 10),
  st AS (SELECT {keys} cat_level_1, {_money('avg(actual_price)')} AS mean_price, {_money('median(actual_price)')} AS median_price,
                {_money('min(actual_price)')} AS min_price, {_money('max(actual_price)')} AS max_price, count(actual_price) AS price_count
         FROM c GROUP BY ALL),
  sg AS (SELECT * FROM ({_SEGS.format(keys=keys, pk=pk)}) WHERE rank <= 15),
  mp AS ({_MEANS.format(keys=keys, pk=pk)}),
  agg_top AS (SELECT {keys} list({{'cat_level_1': cat_level_1, 'product_count': product_count}} ORDER BY rank) AS top_categories FROM top GROUP BY ALL),
  agg_st AS (SELECT {keys} list({{'cat_level_1': cat_level_1, 'mean_price': mean_price, 'median_price': median_price, 'min_price': min_price, 'max_price': max_price, 'price_count': price_count}} ORDER BY cat_level_1) AS price_stats FROM st GROUP BY ALL),
  agg_sg AS (SELECT {keys} list({{'cat_level_1': cat_level_1, 'cat_level_2': cat_level_2, 'avg_price': {_money('avg_price')}, 'product_count': product_count}} ORDER BY rank) AS top_segments FROM sg GROUP BY ALL),
  agg_hi AS (SELECT {keys} list({{'cat_level_1': cat_level_1, 'avg_price': avg_price}} ORDER BY rank) AS highest_priced FROM mp WHERE rank <= 5 GROUP BY ALL),
  agg_lo AS (SELECT {keys} list({{'cat_level_1': cat_level_1, 'avg_price': avg_price}} ORDER BY rank) AS lowest_priced FROM mp WHERE rank > n_cat - 5 GROUP BY ALL)
SELECT {select_keys} tot.total_products,
       coalesce(agg_top.top_categories, []) AS top_categories, coalesce(agg_st.price_stats, []) AS price_stats,
       coalesce(agg_sg.top_segments, []) AS top_segments, coalesce(agg_hi.highest_priced, []) AS highest_priced,
       coalesce(agg_lo.lowest_priced, []) AS lowest_priced
FROM tot {join}"""


REPORT_FACTS_SQL = _report_sql(
    "", "1", "",
    "LEFT JOIN agg_top ON true LEFT JOIN agg_st ON true LEFT JOIN agg_sg ON true LEFT JOIN agg_hi ON true LEFT JOIN agg_lo ON true",
)
RUN_REPORT_FACTS_SQL = _report_sql(
    "run_id,", "run_id", "tot.run_id,",
    " ".join(f"LEFT JOIN {t} ON {t}.run_id = tot.run_id" for t in ("agg_top", "agg_st", "agg_sg", "agg_hi", "agg_lo")),
)
