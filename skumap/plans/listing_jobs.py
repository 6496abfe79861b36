"""Jobs on raw listing lines: ingest, clean, check, de-duplicate and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skumap.operators import catalog, cleaning
from skumap.operators.rules import LEVEL_COLUMNS, PRODUCTION_RULES, tag_by_rules
from skumap.plans.sql_parts import RULE_LABELS_SQL, parsed_price_sql
from skumap.sources import csv_io
from skumap.sources.schemas import RAW_LISTINGS_SCHEMA
from skumap.sources.tables import fresh_dir, read_table, replace_catalog_table, session_settings, write_table

# A task holds all distinct rows of its part in memory, and stored rows are several times smaller.
SMALL_PARTS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def ingest_listing_files(spark: SparkSession, csv_dir: str, table_path: str) -> DataFrame:
    """Read uploaded catalog CSV files with the listing schema and store them.

    Every ``*.csv`` file under ``csv_dir`` is read with the declared schema
    (nothing is inferred; a file missing a column fails), null tokens become
    nulls, and the rows are written as Parquet at ``table_path``. A missing
    folder fails the read.
    """
    rows = csv_io.read_csv(spark, csv_dir, RAW_LISTINGS_SCHEMA)
    return write_table(rows, table_path)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices, drop unpriced rows, add the combined text; store as a table."""
    cleaned = cleaning.clean_listings(read_table(spark, data_dir, "raw_listings"))
    return write_table(cleaned, fresh_dir(spark, "clean_listings"))


CLEAN_LISTINGS_SQL = f"""
SELECT upload_id, line_no, product_id, product_name, about_product, p AS actual_price,
       coalesce(product_name, '') || ' ' || coalesce(about_product, '') AS combined_text
FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM raw_listings) WHERE p IS NOT NULL
"""


def quarantine_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside rows whose price is missing or unparseable, in their own table."""
    held = cleaning.quarantine_unpriced(read_table(spark, data_dir, "raw_listings"))
    return write_table(held, fresh_dir(spark, "quarantine_unpriced"))


QUARANTINE_UNPRICED_SQL = f"""
SELECT upload_id, line_no, product_id, actual_price,
       CASE WHEN actual_price IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM raw_listings WHERE {parsed_price_sql('actual_price')} IS NULL
"""


def price_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: how many prices parse, are missing, fail, or are not positive."""
    return cleaning.price_parse_audit(read_table(spark, data_dir, "raw_listings"))


PRICE_PARSE_AUDIT_SQL = f"""
SELECT upload_id, count(*) AS rows, count(p) AS priced, count(*) FILTER (WHERE actual_price IS NULL) AS missing,
       count(*) FILTER (WHERE actual_price IS NOT NULL AND p IS NULL) AS unparseable,
       count(*) FILTER (WHERE p <= 0) AS non_positive
FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM raw_listings) GROUP BY upload_id
"""


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop re-delivered lines and store the distinct rows as a table."""
    with session_settings(spark, SMALL_PARTS):
        distinct = cleaning.dedupe_listings(read_table(spark, data_dir, "raw_listings"))
        return write_table(distinct, fresh_dir(spark, "dedupe_listings"))


DEDUPE_LISTINGS_SQL = "SELECT DISTINCT * FROM raw_listings"


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each upload: file type, rows present, usable prices."""
    return cleaning.validate_uploads(read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "raw_listings"))


VALIDATE_UPLOADS_SQL = f"""
WITH c AS (SELECT upload_id, count(*) AS n, count({parsed_price_sql('actual_price')}) AS priced FROM raw_listings GROUP BY 1)
SELECT u.upload_id, u.client_code, suffix(u.file_name, '.csv') AS accepted,
       coalesce(c.n, 0) AS row_count, coalesce(c.priced, 0) AS priced_rows,
       CASE WHEN NOT suffix(u.file_name, '.csv') THEN 'rejected_type' WHEN coalesce(c.n, 0) = 0 THEN 'empty'
            WHEN coalesce(c.priced, 0) = 0 THEN 'no_priced_rows' ELSE 'ok' END AS status
FROM uploads u LEFT JOIN c USING (upload_id)
"""


def upsert_listing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads into a fresh product catalog keyed by product id."""
    state = catalog.upsert(None, read_table(spark, data_dir, "raw_listings"), fresh_dir(spark, "catalog"))
    return catalog.catalog_table(state)


UPSERT_LISTING_CATALOG_SQL = f"""
WITH r AS (SELECT * FROM raw_listings WHERE product_id IS NOT NULL),
latest AS (
  SELECT product_id, arg_max({{'product_name': product_name, 'about_product': about_product, 'actual_price': actual_price,
                              'seller_id': seller_id, 'upload_id': upload_id, 'line_no': line_no}},
                             (ingested_at, upload_id, line_no)) AS l
  FROM r GROUP BY product_id),
s AS (SELECT product_id, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at, count(DISTINCT upload_id) AS upload_count
      FROM r GROUP BY product_id)
SELECT latest.product_id, l.product_name, l.about_product, l.actual_price AS actual_price_text,
       {parsed_price_sql('l.actual_price')} AS actual_price, l.seller_id, l.upload_id, l.line_no,
       s.first_seen_at, s.last_seen_at, s.upload_count
FROM latest JOIN s USING (product_id)
"""

TAGGED_CATALOG_TABLE = "tagged_catalog"


def tag_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-tag the merged catalog, one row per product, stored as the table
    ``tagged_catalog`` (replaced on each run)."""
    merged = upsert_listing_catalog(spark, data_dir)
    tagged = tag_by_rules(merged, price_col="actual_price_text").select(
        "product_id", "product_name", "actual_price", *PRODUCTION_RULES, *LEVEL_COLUMNS
    )
    return replace_catalog_table(tagged, TAGGED_CATALOG_TABLE)


TAG_CURRENT_CATALOG_SQL = f"""
WITH cat AS ({UPSERT_LISTING_CATALOG_SQL}),
t AS (SELECT product_id, product_name, actual_price, {RULE_LABELS_SQL} FROM (SELECT *, actual_price AS p FROM cat))
SELECT *, string_split(rule_based_clienta_category, ' > ')[1] AS clienta_level_1,
       string_split(rule_based_clienta_category, ' > ')[2] AS clienta_level_2,
       string_split(rule_based_clienta_category, ' > ')[3] AS clienta_level_3
FROM t
"""


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose list price changed between consecutive uploads."""
    return catalog.price_changes(read_table(spark, data_dir, "raw_listings"))


PRICE_CHANGE_LOG_SQL = f"""
WITH r AS (SELECT *, {parsed_price_sql('actual_price')} AS p FROM raw_listings WHERE product_id IS NOT NULL),
u AS (SELECT product_id, upload_id, arg_max(p, (ingested_at, line_no)) AS price, max(ingested_at) AS changed_at
      FROM r WHERE p IS NOT NULL GROUP BY product_id, upload_id),
w AS (SELECT *, lag(upload_id) OVER (PARTITION BY product_id ORDER BY changed_at, upload_id) AS previous_upload_id,
             lag(price) OVER (PARTITION BY product_id ORDER BY changed_at, upload_id) AS previous_price FROM u)
SELECT product_id, previous_upload_id, upload_id, previous_price, price, price - previous_price AS change, changed_at
FROM w WHERE previous_price IS NOT NULL AND price <> previous_price
"""


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each rule-tagged level-1 category of the merged catalog
    each seller holds, to flag categories one seller dominates."""
    merged = upsert_listing_catalog(spark, data_dir)
    tagged = tag_by_rules(merged, price_col="actual_price_text").select("seller_id", "clienta_level_1")
    return catalog.seller_shares(tagged, "clienta_level_1")


SELLER_CONCENTRATION_SQL = f"""
WITH cat AS ({UPSERT_LISTING_CATALOG_SQL}),
t AS (SELECT seller_id, string_split(rule_based_clienta_category, ' > ')[1] AS clienta_level_1
      FROM (SELECT seller_id, {RULE_LABELS_SQL} FROM (SELECT *, actual_price AS p FROM cat))),
pairs AS (SELECT clienta_level_1, seller_id, count(*) AS products FROM t GROUP BY ALL),
totals AS (SELECT clienta_level_1, sum(products) AS category_products, count(*) AS category_sellers,
                  max(products) AS top_products FROM pairs GROUP BY ALL)
SELECT p.clienta_level_1, p.seller_id, p.products, t.category_products, t.category_sellers,
       p.products / t.category_products AS share, p.products = t.top_products AS is_top_seller
FROM pairs p JOIN totals t ON p.clienta_level_1 IS NOT DISTINCT FROM t.clienta_level_1
"""
