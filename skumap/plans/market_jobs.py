"""Jobs that set runs, months and brands against the whole market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skumap.operators import labels, market
from skumap.plans.analysis_jobs import export
from skumap.plans.sql_parts import EXPORT_LEVELS_SQL, GUIDE_LABELS_SQL, RULE_LABELS_SQL, parsed_price_sql
from skumap.sources.tables import fresh_dir, read_table


def run_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's segments beside those of the market: what is underrepresented, absent, dearer or cheaper."""
    return market.run_vs_market(export(spark, data_dir))


def segment_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean price of each segment month by month."""
    return market.segment_price_trends(export(spark, data_dir), read_table(spark, data_dir, "uploads"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged products whose price doesn't fit their segment."""
    return market.price_outliers(export(spark, data_dir))


def market_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a price summary per run and follow the market's prices from run to run."""
    root = fresh_dir(spark, "price_summaries")
    market.store_price_summaries(export(spark, data_dir), root)
    return market.market_price_history(spark, root, read_table(spark, data_dir, "uploads"))


def brand_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deeply each brand discounts in every department."""
    return market.brand_discounts(read_table(spark, data_dir, "raw_listings"))


def audit_labels_by_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-given labels that depart from the written tagging guide."""
    return labels.guide_departures(read_table(spark, data_dir, "labelled_listings"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return.
# ---------------------------------------------------------------------------

_C = f"c AS (SELECT * FROM ({EXPORT_LEVELS_SQL}) WHERE cat_level_1 IS NOT NULL)"

RUN_VS_MARKET_SQL = f"""WITH {_C},
m AS (SELECT cat_level_1, cat_level_2, count(*) / (SELECT count(*) FROM c) AS market_share, avg(actual_price) AS market_avg_price FROM c GROUP BY ALL),
r AS (SELECT run_id, count(*) AS n FROM c GROUP BY run_id)
SELECT r.run_id, m.cat_level_1, m.cat_level_2, count(c.run_id) AS run_products, count(c.run_id) / any_value(r.n) AS run_share, any_value(m.market_share) AS market_share,
       count(c.run_id) / any_value(r.n) / any_value(m.market_share) AS representation, avg(c.actual_price) AS run_avg_price, any_value(m.market_avg_price) AS market_avg_price
FROM r CROSS JOIN m LEFT JOIN c ON c.run_id = r.run_id AND c.cat_level_1 = m.cat_level_1 AND c.cat_level_2 = m.cat_level_2 GROUP BY 1, 2, 3"""

SEGMENT_PRICE_TRENDS_SQL = f"""WITH {_C},
s AS (SELECT cat_level_1, cat_level_2, CAST(date_trunc('month', uploaded_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS product_count, avg(actual_price) AS avg_price
      FROM c JOIN uploads ON upload_id = run_id WHERE actual_price IS NOT NULL GROUP BY ALL)
SELECT *, avg_price / nullif(first_value(avg_price) OVER (PARTITION BY cat_level_1, cat_level_2 ORDER BY month), 0) AS price_index FROM s"""

PRICE_OUTLIERS_SQL = f"""WITH {_C},
q AS (SELECT cat_level_1, cat_level_2, quantile_cont(actual_price, 0.25) AS q1, quantile_cont(actual_price, 0.5) AS q2, quantile_cont(actual_price, 0.75) AS q3 FROM c GROUP BY ALL)
SELECT run_id, product_id, product_name, cat_level_1, cat_level_2, actual_price, q2 AS median_price, q1 - 3 * (q3 - q1) AS low_limit, q3 + 3 * (q3 - q1) AS high_limit
FROM c JOIN q USING (cat_level_1, cat_level_2) WHERE actual_price < q1 - 3 * (q3 - q1) - 1e-6 OR actual_price > q3 + 3 * (q3 - q1) + 1e-6"""

BRAND_DISCOUNTS_SQL = f"""
WITH latest AS (SELECT arg_max({{'product_name': product_name, 'brand': brand, 'a': actual_price, 'd': discounted_price}}, (ingested_at, upload_id, line_no)) AS l
           FROM raw_listings WHERE product_id IS NOT NULL GROUP BY product_id),
t AS (SELECT *, {RULE_LABELS_SQL} FROM (SELECT l.product_name, l.brand, l.a, l.d, {parsed_price_sql('l.a')} AS p, {parsed_price_sql('l.d')} AS o FROM latest)),
x AS (SELECT lower(trim(brand, ' ')) AS brand, rule_based_clientb_department AS department,
             CASE WHEN p IS NOT NULL THEN TRY_CAST(trim(translate(a, '₹,', '')) AS DECIMAL(38, 9)) END AS list, CASE WHEN o IS NOT NULL THEN TRY_CAST(trim(translate(d, '₹,', '')) AS DECIMAL(38, 9)) END AS offer FROM t)
SELECT brand, department, count(*) AS product_count, sum(list) AS list_total, sum(offer) AS offer_total, 1 - CAST(sum(offer) AS DOUBLE) / CAST(sum(list) AS DOUBLE) AS discount_share
FROM x WHERE brand <> '' AND list > 0 AND offer > 0 GROUP BY ALL"""

AUDIT_LABELS_BY_GUIDE_SQL = f"""
WITH g AS (SELECT *, {GUIDE_LABELS_SQL} FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM labelled_listings)),
t AS (SELECT product_id, labelled_at, annotator, 'clienta_category' AS target, client_a_category AS given_label, guide_clienta_category AS guide_label, notes FROM g
      UNION ALL SELECT product_id, labelled_at, annotator, 'clientb_department', client_b_department, guide_clientb_department, notes FROM g
      UNION ALL SELECT product_id, labelled_at, annotator, 'clientb_price_tier', client_b_price_tier, guide_clientb_price_tier, notes FROM g)
SELECT product_id, labelled_at, annotator, target, given_label, guide_label,
       CASE WHEN given_label IS NULL THEN 'missing' WHEN lower(regexp_replace(given_label, '[ \\t\\r\\n]', '', 'g')) = lower(regexp_replace(guide_label, '[ \\t\\r\\n]', '', 'g')) THEN 'spelling' ELSE 'different' END AS departure, notes
FROM t WHERE guide_label <> 'Needs_ML_Prediction' AND given_label IS DISTINCT FROM guide_label"""
