"""Find words worth a new tagging rule among listings that today's rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumap.functions.text import fold_case, letter_runs
from skumap.operators.features import tokens

LEAST_ROWS = 5
LEAST_PRECISION = 0.9


def _hits(names: DataFrame, terms: DataFrame) -> DataFrame:
    """Pairs of a name and a term within it. Names look terms up by their first two or
    three letters, so that only terms which begin somewhere in the name are compared with it."""
    letters = F.explode(F.concat(letter_runs("name", 2), letter_runs("name", 3))).alias("letters")
    keyed = terms.withColumn("letters", F.substring("term", 1, 3))
    return names.select("*", letters).join(keyed, "letters").where(F.contains("name", "term")).drop("letters")


def suggested_terms(
    labelled: DataFrame, missed: DataFrame, label: str, *, name: str = "product_name", least_rows: int = LEAST_ROWS, least_precision: float = LEAST_PRECISION, stop_words=None
) -> DataFrame:
    """Words of labelled names which nearly always mean one label, with what a rule on them would newly tag.

    Both inputs hold only listings that no present rule tags. As in a rule, a term
    counts wherever it stands in the lower-cased name, also inside a longer
    word. ``labelled_rows`` are the labelled listings it hits, ``matching_rows`` those with its most frequent
    ``label`` (ties: the first in order), ``precision`` their share, and ``new_rows``
    the listings of ``missed`` it hits. Terms with fewer than ``least_rows`` or
    less than ``least_precision`` are left out; so are rows without a name or label.

    Equal names are counted first, so a listing delivered a million times is searched once.
    """
    evidence = labelled.where(F.col(label).isNotNull()).groupBy(fold_case(name).alias("name"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    terms = tokens(evidence.where("name IS NOT NULL"), "name", "terms", stop_words).select(F.explode("terms").alias("term")).distinct()
    by_label = _hits(evidence, terms).groupBy("term", "label").agg(F.sum("rows").alias("rows"))
    most = F.min(F.struct((-F.col("rows")).alias("less"), "label"))
    judged = by_label.groupBy("term").agg(most["label"].alias("label"), F.sum("rows").alias("labelled_rows"), F.max("rows").alias("matching_rows"))
    judged = judged.withColumn("precision", F.col("matching_rows") / F.col("labelled_rows")).where((F.col("labelled_rows") >= least_rows) & (F.col("precision") >= least_precision))
    names = missed.groupBy(fold_case(name).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    reached = _hits(names, judged.select("term")).groupBy("term").agg(F.sum("rows").alias("new_rows"))
    return judged.join(reached, "term", "left").fillna(0, ["new_rows"])
