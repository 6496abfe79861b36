"""Jobs on the hand-labelled catalog: label checks, class tables and the text
and price features the classifier heads are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumap.operators import features, labels
from skumap.plans.sql_parts import RULE_LABELS_SQL, STOP_LIST_SQL, parsed_price_sql
from skumap.sources.tables import read_table


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.training_corpus(read_table(spark, data_dir, "labelled_listings"))


def rule_precision(spark, data_dir):
    """Agreement of each rule label with the hand labels."""
    return labels.rule_precision(read_table(spark, data_dir, "labelled_listings"))


def label_conflicts(spark, data_dir):
    """Products whose repeated labellings disagree."""
    return labels.label_conflicts(read_table(spark, data_dir, "labelled_listings"))


def label_path_profile(spark, data_dir):
    """Ground-truth path depths and how many rows can train each level."""
    return labels.label_path_profile(read_table(spark, data_dir, "labelled_listings"))


def head_class_weights(spark, data_dir):
    """Each head's classes with counts, kept flags and balanced weights."""
    return labels.class_weights(corpus(spark, data_dir))


def product_tokens(spark, data_dir):
    """Word tokens of each training row, stop words removed."""
    return features.tokens(corpus(spark, data_dir)).select("product_id", "labelled_at", "tokens")


def term_idf(spark, data_dir):
    """Vocabulary of the training corpus with document counts and smoothed IDF."""
    return features.idf_table(features.tokens(corpus(spark, data_dir)))


def text_tfidf(spark, data_dir):
    """Normalised TF-IDF weight per training row and term, as a long table."""
    docs = features.tokens(corpus(spark, data_dir))
    return features.tfidf_long(docs, ["product_id", "labelled_at"])


def price_standardized(spark, data_dir):
    """Training prices as population z-scores."""
    return features.standardized_price(corpus(spark, data_dir)).select("product_id", "labelled_at", "actual_price", "price_z")


_CORPUS = f"""corpus AS (
  SELECT *, coalesce(product_name, '') || ' ' || coalesce(about_product, '') AS combined_text
  FROM (SELECT * REPLACE ({parsed_price_sql('actual_price')} AS actual_price) FROM labelled_listings)
  WHERE actual_price IS NOT NULL)"""

RULE_PRECISION_SQL = f"""
WITH t AS (SELECT *, {RULE_LABELS_SQL} FROM (SELECT *, {parsed_price_sql('actual_price')} AS p FROM labelled_listings)),
pairs AS (
  SELECT 'clienta_category' AS target, rule_based_clienta_category AS rule_label, client_a_category AS truth FROM t
  UNION ALL SELECT 'clientb_department', rule_based_clientb_department, client_b_department FROM t
  UNION ALL SELECT 'clientb_price_tier', rule_based_clientb_price_tier, client_b_price_tier FROM t)
SELECT target, rule_label, count(*) AS tagged_rows, count(truth) AS labelled_rows,
       count(*) FILTER (WHERE rule_label = truth) AS matching_rows,
       CASE WHEN count(truth) > 0 THEN (count(*) FILTER (WHERE rule_label = truth)) / count(truth) END AS precision
FROM pairs WHERE rule_label IS NOT NULL AND rule_label <> 'Needs_ML_Prediction' GROUP BY ALL
"""

LABEL_CONFLICTS_SQL = """
SELECT product_id, count(*) AS label_rows,
       count(DISTINCT client_a_category) + max(CASE WHEN client_a_category IS NULL THEN 1 ELSE 0 END) AS paths,
       count(DISTINCT client_b_department) + max(CASE WHEN client_b_department IS NULL THEN 1 ELSE 0 END) AS departments,
       count(DISTINCT client_b_price_tier) + max(CASE WHEN client_b_price_tier IS NULL THEN 1 ELSE 0 END) AS tiers
FROM labelled_listings GROUP BY product_id
HAVING paths > 1 OR departments > 1 OR tiers > 1
"""

LABEL_PATH_PROFILE_SQL = f"""
SELECT CAST(coalesce(len(string_split(client_a_category, ' > ')), 0) AS INTEGER) AS depth, count(*) AS label_rows,
       count({parsed_price_sql('actual_price')}) AS priced_rows
FROM labelled_listings GROUP BY 1
"""

HEAD_CLASS_WEIGHTS_SQL = f"""
WITH {_CORPUS},
lab AS (
  SELECT 'clienta_level_1' AS head, coalesce(string_split(client_a_category, ' > ')[1], 'None') AS label, 2 AS m FROM corpus
  UNION ALL SELECT 'clienta_level_2', coalesce(string_split(client_a_category, ' > ')[2], 'None'), 2 FROM corpus
  UNION ALL SELECT 'clienta_level_3', coalesce(string_split(client_a_category, ' > ')[3], 'None'), 2 FROM corpus
  UNION ALL SELECT 'clientb_department', coalesce(client_b_department, 'None'), 2 FROM corpus
  UNION ALL SELECT 'clientb_price_tier', coalesce(client_b_price_tier, 'None'), 1 FROM corpus),
c AS (SELECT head, label, count(*) AS rows, count(*) >= min(m) AS kept FROM lab WHERE label <> 'None' GROUP BY head, label)
SELECT head, label, rows, kept,
       CASE WHEN kept THEN sum(CASE WHEN kept THEN rows END) OVER (PARTITION BY head)
                           / (count(CASE WHEN kept THEN 1 END) OVER (PARTITION BY head) * rows) END AS weight
FROM c
"""

PRICE_STANDARDIZED_SQL = f"""
WITH {_CORPUS}, s AS (SELECT avg(actual_price) AS m, stddev_pop(actual_price) AS sd FROM corpus)
SELECT product_id, labelled_at, actual_price,
       CASE WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE (actual_price - m) / sd END AS price_z
FROM corpus, s
"""


# Token jobs restated in SQL: the same pattern over the lower-cased text, minus
# the packaged stop list.
_TOKENS = f"""tok AS (
  SELECT product_id, labelled_at, row_number() OVER () AS rid,
         [t FOR t IN regexp_extract_all(lower(combined_text), '[\\p{{L}}\\p{{N}}_]{{2,}}') IF NOT list_contains({STOP_LIST_SQL}, t)] AS tokens
  FROM corpus)"""

PRODUCT_TOKENS_SQL = f"WITH {_CORPUS}, {_TOKENS} SELECT product_id, labelled_at, tokens FROM tok"

_IDF = """idf AS (
  SELECT term, count(*) AS doc_count, ln((1 + (SELECT count(*) FROM tok)) / (1 + count(*))) + 1 AS idf
  FROM (SELECT DISTINCT rid, unnest(tokens) AS term FROM tok) GROUP BY term)"""

TERM_IDF_SQL = f"WITH {_CORPUS}, {_TOKENS}, {_IDF} SELECT * FROM idf"

TEXT_TFIDF_SQL = f"""WITH {_CORPUS}, {_TOKENS}, {_IDF},
tf AS (SELECT rid, product_id, labelled_at, term, count(*) AS n
       FROM (SELECT rid, product_id, labelled_at, unnest(tokens) AS term FROM tok) GROUP BY ALL),
w AS (SELECT tf.*, n * idf.idf AS x FROM tf JOIN idf USING (term))
SELECT product_id, labelled_at, term, x / sqrt(sum(x * x) OVER (PARTITION BY rid)) AS weight FROM w"""
