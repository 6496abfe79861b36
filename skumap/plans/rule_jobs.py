"""Rule tagging jobs over raw listings.

Tagging is one narrow projection over the scan (the rules compile into a
single CASE expression); the coverage jobs add one small aggregation whose
partial stage runs map-side, so only a handful of rows per partition shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skumap.operators import rules
from skumap.operators.cleaning import accepted_file
from skumap.operators.rule_index import tag_by_own_rules
from skumap.operators.rule_suggestions import suggested_terms
from skumap.operators.rules import NEEDS_MODEL, rule_output, rules_from_table, tag_by_rules
from skumap.plans.sql_parts import GUIDE_LABELS_SQL, RULE_LABELS_SQL, STOP_LIST_SQL, TAGGED_LISTINGS_SQL, parsed_price_sql
from skumap.sources import csv_io, run_store
from skumap.sources.tables import fresh_dir, read_table, replace_catalog_table

RULE_TABLE_NAME = "products_with_rules"


def tagged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-tagged projection of raw_listings (no row dropped)."""
    return rule_output(tag_by_rules(read_table(spark, data_dir, "raw_listings")))


def tag_by_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every listing by the production rules and store the result as the
    catalog table ``products_with_rules`` (created or replaced)."""
    return replace_catalog_table(tagged_listings(spark, data_dir), RULE_TABLE_NAME)


TAG_BY_RULES_SQL = f"SELECT * FROM ({TAGGED_LISTINGS_SQL})"


def coverage(tagged: DataFrame, label: str = "rule_based_clienta_category") -> DataFrame:
    """Rows per rule label, the miss sentinel included, ranked by count
    (ties by label). The window sorts the per-label counts only."""
    counts = tagged.groupBy(label).agg(F.count(F.lit(1)).alias("product_count"))
    order = Window.orderBy(F.desc("product_count"), F.asc(label))
    return counts.withColumn("rank", F.row_number().over(order))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings each client A rule path tags, and how many are left
    for the classifiers."""
    return coverage(tagged_listings(spark, data_dir))


RULE_COVERAGE_SQL = f"""
WITH tagged AS ({TAGGED_LISTINGS_SQL})
SELECT rule_based_clienta_category, count(*) AS product_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, rule_based_clienta_category) AS INTEGER) AS rank
FROM tagged GROUP BY rule_based_clienta_category
"""


def store_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each upload's rule-tagged rows under run_id = upload_id in a
    run-partitioned store, then read every run back."""
    stored = tagged_listings(spark, data_dir).withColumnRenamed("upload_id", "run_id")
    root = fresh_dir(spark, "run_results")
    run_store.store_runs(stored, root)
    return run_store.read_runs(spark, root, stored.columns)


STORE_RUN_RESULTS_SQL = f"SELECT * EXCLUDE (upload_id), upload_id AS run_id FROM ({TAGGED_LISTINGS_SQL})"


def tag_by_guide_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag listings by the annotators' written guide rules."""
    raw = read_table(spark, data_dir, "raw_listings")
    return rules.tag_by_guide_rules(raw).select(
        "upload_id", "line_no", "guide_clienta_category", "guide_clientb_department", "guide_clientb_price_tier"
    )


TAG_BY_GUIDE_RULES_SQL = f"""
SELECT upload_id, line_no, {GUIDE_LABELS_SQL}
FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM raw_listings)
"""


def rule_preset_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate production against guide labels per target."""
    raw = read_table(spark, data_dir, "raw_listings")
    both = rules.apply_rule_sets(raw, {**rules.PRODUCTION_RULES, **rules.GUIDE_RULES})
    pairs = F.array(
        F.struct(F.lit("category").alias("target"), F.col("rule_based_clienta_category").alias("sql_label"), F.col("guide_clienta_category").alias("guide_label")),
        F.struct(F.lit("department").alias("target"), F.col("rule_based_clientb_department").alias("sql_label"), F.col("guide_clientb_department").alias("guide_label")),
    )
    return (
        both.select(F.inline(pairs))
        .groupBy("target", "sql_label", "guide_label")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .select("target", "sql_label", "guide_label", F.col("sql_label").eqNullSafe(F.col("guide_label")).alias("agree"), "product_count")
    )


RULE_PRESET_DISAGREEMENT_SQL = f"""
WITH t AS (
  SELECT {RULE_LABELS_SQL}, {GUIDE_LABELS_SQL}
  FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM raw_listings)
), pairs AS (
  SELECT 'category' AS target, rule_based_clienta_category AS sql_label, guide_clienta_category AS guide_label FROM t
  UNION ALL
  SELECT 'department', rule_based_clientb_department, guide_clientb_department FROM t
)
SELECT target, sql_label, guide_label, sql_label IS NOT DISTINCT FROM guide_label AS agree, count(*) AS product_count
FROM pairs GROUP BY ALL
"""


def tag_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag listings for every client whose rules are stored in ``tag_rules``:
    one row per listing and (client, target), first matching rule by priority."""
    raw = read_table(spark, data_dir, "raw_listings")
    rule_sets = rules_from_table(read_table(spark, data_dir, "tag_rules"))
    return rules.tag_by_rule_table(raw, rule_sets)


# Rule-table tagging restated in SQL: every listing against every active rule,
# then the first match per listing and (client, target).
_RULE_TABLE_SQL = f"""
  r AS (SELECT *, row_number() OVER () AS rid, {parsed_price_sql('actual_price')} AS p FROM raw_listings),
  ru AS (
    SELECT *, [lower(t) FOR t IN all_terms] AS a, [lower(t) FOR t IN any_terms] AS o
    FROM tag_rules WHERE active
  ),
  targets AS (SELECT DISTINCT client_code, target FROM ru),
  tested AS (
    SELECT r.rid, ru.client_code, ru.target, ru.label, ru.rule_id, ru.priority, ru.terms_or_price,
           (len(ru.a) > 0 OR len(ru.o) > 0) AS text_applies,
           (ru.price_min IS NOT NULL OR ru.price_max IS NOT NULL) AS price_applies,
           (f IS NOT NULL
              AND len([t FOR t IN ru.a IF contains(f, t)]) = len(ru.a)
              AND (len(ru.o) = 0 OR len([t FOR t IN ru.o IF contains(f, t)]) > 0)) AS text_ok,
           (r.p IS NOT NULL
              AND (ru.price_min IS NULL OR CASE WHEN ru.min_inclusive THEN r.p >= ru.price_min ELSE r.p > ru.price_min END)
              AND (ru.price_max IS NULL OR CASE WHEN ru.max_inclusive THEN r.p <= ru.price_max ELSE r.p < ru.price_max END)) AS price_ok
    FROM r CROSS JOIN ru,
         LATERAL (SELECT CASE ru.match_field WHEN 'brand' THEN lower(r.brand) ELSE lower(r.product_name) END AS f)
  ),
  matched AS (
    SELECT rid, client_code, target,
           arg_min(label, (priority, rule_id)) AS label, arg_min(rule_id, (priority, rule_id)) AS rule_id
    FROM tested
    WHERE CASE WHEN terms_or_price THEN (text_applies AND text_ok) OR (price_applies AND price_ok)
               ELSE (NOT text_applies OR text_ok) AND (NOT price_applies OR price_ok) END
    GROUP BY rid, client_code, target
  ),
  rule_table AS (
    SELECT r.upload_id, r.line_no, t.client_code, t.target,
           coalesce(m.label, 'Needs_ML_Prediction') AS label, m.rule_id
    FROM r CROSS JOIN targets t
    LEFT JOIN matched m ON m.rid = r.rid AND m.client_code = t.client_code AND m.target = t.target
  )
"""

TAG_BY_RULE_TABLE_SQL = f"WITH {_RULE_TABLE_SQL} SELECT * FROM rule_table"


def rule_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per client, target and label under the stored rules, misses
    included, ranked within (client, target)."""
    tagged = tag_by_rule_table(spark, data_dir)
    counts = tagged.groupBy("client_code", "target", "label").agg(F.count(F.lit(1)).alias("product_count"))
    order = Window.partitionBy("client_code", "target").orderBy(F.desc("product_count"), F.asc("label"))
    return counts.withColumn("rank", F.row_number().over(order))


RULE_TABLE_COVERAGE_SQL = f"""
WITH {_RULE_TABLE_SQL}
SELECT client_code, target, label, count(*) AS product_count,
       CAST(row_number() OVER (PARTITION BY client_code, target ORDER BY count(*) DESC, label) AS INTEGER) AS rank
FROM rule_table GROUP BY client_code, target, label
"""


def rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored rule, the listings it matches, those it decides, and those only it can tag."""
    return rules.rule_effects(read_table(spark, data_dir, "raw_listings"), read_table(spark, data_dir, "tag_rules"))


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that could become client A rules: they nearly always mean one path and reach listings no rule tags."""
    missed = lambda name: tag_by_rules(read_table(spark, data_dir, name)).where(F.col("rule_based_clienta_category") == NEEDS_MODEL)
    return suggested_terms(missed("labelled_listings"), missed("raw_listings"), "client_a_category")


# The same by testing every term on every name.
SUGGEST_RULES_SQL = f"""
WITH evidence AS (
  SELECT lower(product_name) AS name, client_a_category AS label
  FROM (SELECT *, {RULE_LABELS_SQL} FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM labelled_listings))
  WHERE rule_based_clienta_category = 'Needs_ML_Prediction' AND client_a_category IS NOT NULL
), missed AS (
  SELECT lower(product_name) AS name
  FROM (SELECT *, {RULE_LABELS_SQL} FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM raw_listings))
  WHERE rule_based_clienta_category = 'Needs_ML_Prediction'
), terms AS (
  SELECT DISTINCT term FROM (SELECT unnest(regexp_extract_all(name, '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM evidence)
  WHERE NOT list_contains({STOP_LIST_SQL}, term)
), counted AS (
  SELECT term, label, count(*) AS n FROM terms JOIN evidence ON contains(name, term) GROUP BY ALL
), judged AS (
  SELECT term, arg_min(label, (-n, label)) AS label, CAST(sum(n) AS BIGINT) AS labelled_rows, max(n) AS matching_rows FROM counted GROUP BY term
)
SELECT *, matching_rows / labelled_rows AS precision, (SELECT count(*) FROM missed WHERE contains(name, term)) AS new_rows
FROM judged WHERE labelled_rows >= 5 AND matching_rows / labelled_rows >= 0.9
"""


# Fixed-rule clients and the labels they receive: client A the path, client B
# the department and the tier.
FIXED_CLIENT_TARGETS = {
    "A": (("category", "rule_based_clienta_category"),),
    "B": (("department", "rule_based_clientb_department"), ("price_tier", "rule_based_clientb_price_tier")),
}


def tag_by_upload_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each accepted upload's lines in its own client's taxonomy.

    Clients A and B use the fixed rules, all others their stored rules, which
    are looked up in an index, however many clients there are.
    """
    uploads = read_table(spark, data_dir, "uploads").where(accepted_file("file_name")).select("upload_id", "client_code")
    raw = read_table(spark, data_dir, "raw_listings").join(uploads, "upload_id")
    client = F.col("client_code")
    entries = F.lit(None)
    for code, targets in FIXED_CLIENT_TARGETS.items():
        labels = F.array(*[F.struct(F.lit(t).alias("target"), F.col(c).alias("label")) for t, c in targets])
        entries = F.when(client == code, labels).otherwise(entries)
    fixed = tag_by_rules(raw.where(client.isin(*FIXED_CLIENT_TARGETS))).select("upload_id", "line_no", "client_code", F.inline(entries))
    stored = tag_by_own_rules(raw.where(~client.isin(*FIXED_CLIENT_TARGETS)), read_table(spark, data_dir, "tag_rules"))
    return fixed.unionByName(stored.drop("rule_id"))


TAG_BY_UPLOAD_CLIENT_SQL = f"""
WITH {_RULE_TABLE_SQL},
  up AS (SELECT upload_id, client_code FROM uploads WHERE suffix(file_name, '.csv')),
  tagged AS (SELECT t.*, row_number() OVER () AS rid0 FROM ({TAGGED_LISTINGS_SQL}) t),
  fixed AS (
    SELECT t.upload_id, t.line_no, up.client_code, 'category' AS target, t.rule_based_clienta_category AS label
    FROM tagged t JOIN up USING (upload_id) WHERE up.client_code = 'A'
    UNION ALL
    SELECT t.upload_id, t.line_no, up.client_code, 'department', t.rule_based_clientb_department
    FROM tagged t JOIN up USING (upload_id) WHERE up.client_code = 'B'
    UNION ALL
    SELECT t.upload_id, t.line_no, up.client_code, 'price_tier', t.rule_based_clientb_price_tier
    FROM tagged t JOIN up USING (upload_id) WHERE up.client_code = 'B'
  )
SELECT * FROM fixed
UNION ALL
SELECT rt.upload_id, rt.line_no, rt.client_code, rt.target, rt.label
FROM rule_table rt JOIN up ON up.upload_id = rt.upload_id AND up.client_code = rt.client_code
WHERE up.client_code NOT IN ('A', 'B')
"""


def unmapped_for_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and labels the rules could not tag (one row per miss)."""
    tagged = tag_by_rules(read_table(spark, data_dir, "raw_listings"))
    misses = F.array(
        F.struct(F.lit("clienta_category").alias("target"), F.col("rule_based_clienta_category").alias("label")),
        F.struct(F.lit("clientb_department").alias("target"), F.col("rule_based_clientb_department").alias("label")),
    )
    return (
        tagged.select("upload_id", "line_no", "product_id", "product_name", F.inline(misses))
        .where(F.col("label") == NEEDS_MODEL)
        .drop("label")
    )


UNMAPPED_FOR_MODELS_SQL = f"""
WITH t AS ({TAGGED_LISTINGS_SQL})
SELECT upload_id, line_no, product_id, product_name, 'clienta_category' AS target FROM t WHERE rule_based_clienta_category = 'Needs_ML_Prediction'
UNION ALL
SELECT upload_id, line_no, product_id, product_name, 'clientb_department' FROM t WHERE rule_based_clientb_department = 'Needs_ML_Prediction'
"""


def export_tagged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule-tagged listings as a headered CSV folder and read the
    folder back with the declared schema; the read-back rows are returned."""
    tagged = tagged_listings(spark, data_dir)
    path = fresh_dir(spark, "tagged_csv")
    csv_io.write_csv(tagged, path)
    return csv_io.read_csv(spark, path, tagged.schema, null_tokens=())


EXPORT_TAGGED_CSV_SQL = f"""
SELECT upload_id, line_no, {', '.join(f"nullif({c}, '') AS {c}" for c in (
    'product_id', 'product_name', 'about_product', 'actual_price', 'rule_based_clienta_category',
    'rule_based_clientb_department', 'rule_based_clientb_price_tier', 'clienta_level_1', 'clienta_level_2', 'clienta_level_3'))}
FROM ({TAGGED_LISTINGS_SQL})
"""
