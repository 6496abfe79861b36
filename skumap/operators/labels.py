"""Ground-truth labels: the training corpus, head label sets and label checks.

The labelled catalog gives each product a client A path and client B
department and tier. Training rows are labelled rows whose price parses;
levels 1-3 are the first three parts of the path split fully on `` > ``;
null labels are the string ``None`` and never train a head.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumap.functions.paths import path_depth, path_level, split_label_path
from skumap.functions.prices import parse_price
from skumap.functions.text import combined_text
from skumap.operators.rules import GUIDE_RULES, NEEDS_MODEL, PRODUCTION_RULES, apply_rule_sets

NO_LABEL = "None"


@dataclass(frozen=True)
class HeadSpec:
    """One classifier head: its label column, the heads feeding it, the least rows
    a class needs to be kept, and whether scoring can do without the head."""

    name: str
    parents: tuple[str, ...] = ()
    min_count: int = 2
    optional: bool = False


# The five heads: three chained client A levels and two flat client B labels.
HEADS = (
    HeadSpec("clienta_level_1"),
    HeadSpec("clienta_level_2", ("clienta_level_1",)),
    HeadSpec("clienta_level_3", ("clienta_level_1", "clienta_level_2"), optional=True),
    HeadSpec("clientb_department"),
    HeadSpec("clientb_price_tier", min_count=1),
)
HEAD_NAMES = tuple(h.name for h in HEADS)


def labelled_corpus(labelled: DataFrame, labels: dict[str, Column]) -> DataFrame:
    """Labelled rows with a parsed price, the combined text and one column per head with its label."""
    return (
        labelled.withColumn("actual_price", parse_price("actual_price"))
        .where(F.col("actual_price").isNotNull())
        .withColumn("combined_text", combined_text("product_name", "about_product"))
        .withColumns({k: F.coalesce(v, F.lit(NO_LABEL)) for k, v in labels.items()})
    )


def training_corpus(labelled: DataFrame) -> DataFrame:
    """The corpus of clients A and B: three levels of the path, the department and the tier."""
    parts = split_label_path("client_a_category")
    labels = {
        "clienta_level_1": path_level(parts, 0),
        "clienta_level_2": path_level(parts, 1),
        "clienta_level_3": path_level(parts, 2),
        "clientb_department": F.col("client_b_department"),
        "clientb_price_tier": F.col("client_b_price_tier"),
    }
    return labelled_corpus(labelled, labels)


def head_rows(corpus: DataFrame, head: HeadSpec) -> DataFrame:
    """A head's candidate rows: those that carry its label."""
    return corpus.where(F.col(head.name) != NO_LABEL)


def class_counts(rows: DataFrame, label: str) -> DataFrame:
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def supported_rows(rows: DataFrame, head: HeadSpec) -> DataFrame:
    """Drop classes with fewer than ``min_count`` rows (a semi-join with the
    kept classes; the class table has one row per class)."""
    if head.min_count <= 1:
        return rows
    kept = class_counts(rows, head.name).where(F.col("rows") >= head.min_count).select(head.name)
    return rows.join(kept, head.name, "left_semi")


def class_weights(corpus: DataFrame, heads=HEADS) -> DataFrame:
    """Per head and class: rows, whether kept, and the balanced weight
    ``N / (K * rows)`` over the kept rows (null when not kept)."""
    entries = F.array(*[F.struct(F.lit(h.name).alias("head"), F.col(h.name).alias("label"), F.lit(h.min_count).alias("min_count")) for h in heads])
    counts = (
        corpus.select(F.inline(entries))
        .where(F.col("label") != NO_LABEL)
        .groupBy("head", "label", "min_count")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("kept", F.col("rows") >= F.col("min_count"))
    )
    per_head = Window.partitionBy("head")
    n = F.sum(F.when(F.col("kept"), F.col("rows"))).over(per_head)
    k = F.count(F.when(F.col("kept"), F.lit(1))).over(per_head)
    return counts.select(
        "head", "label", "rows", "kept", F.when(F.col("kept"), n / (k * F.col("rows"))).alias("weight")
    )


def label_conflicts(labelled: DataFrame) -> DataFrame:
    """Products labelled more than once whose labellings disagree.

    Distinct values are counted with null as a value of its own (a struct
    wrapping a null is itself not null).
    """
    def distinct(c: str) -> Column:
        return F.count_distinct(F.struct(F.col(c)))

    return (
        labelled.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("label_rows"),
            distinct("client_a_category").alias("paths"),
            distinct("client_b_department").alias("departments"),
            distinct("client_b_price_tier").alias("tiers"),
        )
        .where((F.col("paths") > 1) | (F.col("departments") > 1) | (F.col("tiers") > 1))
    )


def label_path_profile(labelled: DataFrame) -> DataFrame:
    """Rows per client A path depth, and how many of them have a price."""
    return (
        labelled.groupBy(path_depth("client_a_category").alias("depth"))
        .agg(F.count(F.lit(1)).alias("label_rows"), F.count(parse_price("actual_price")).alias("priced_rows"))
        .select(F.col("depth").cast("int").alias("depth"), "label_rows", "priced_rows")
    )


RULE_TARGETS = (
    ("clienta_category", "rule_based_clienta_category", "client_a_category"),
    ("clientb_department", "rule_based_clientb_department", "client_b_department"),
    ("clientb_price_tier", "rule_based_clientb_price_tier", "client_b_price_tier"),
)


def rule_precision(labelled: DataFrame) -> DataFrame:
    """How often each rule label equals the hand label, per target and label."""
    tagged = apply_rule_sets(labelled, PRODUCTION_RULES)
    pairs = F.array(
        *[F.struct(F.lit(t).alias("target"), F.col(r).alias("rule_label"), F.col(truth).alias("truth")) for t, r, truth in RULE_TARGETS]
    )
    return (
        tagged.select(F.inline(pairs))
        .where(F.col("rule_label").isNotNull() & (F.col("rule_label") != NEEDS_MODEL))
        .groupBy("target", "rule_label")
        .agg(
            F.count(F.lit(1)).alias("tagged_rows"),
            F.count("truth").alias("labelled_rows"),
            F.count_if(F.col("rule_label") == F.col("truth")).alias("matching_rows"),
        )
        .withColumn("precision", F.when(F.col("labelled_rows") > 0, F.col("matching_rows") / F.col("labelled_rows")))
    )


def guide_departures(labelled: DataFrame) -> DataFrame:
    """Hand-given labels that depart from the written tagging guide, one row per labelling and target.

    ``departure`` says how: the label is ``missing``, differs in ``spelling`` (letter case and white space) only, or is ``different``.
    Where the guide has no label nothing is listed.
    """
    tagged = apply_rule_sets(labelled, GUIDE_RULES)
    pairs = F.array(
        *[F.struct(F.lit(t).alias("target"), F.col(given).alias("given_label"), F.col(rule.replace("rule_based", "guide")).alias("guide_label")) for t, rule, given in RULE_TARGETS]
    )
    plain = lambda c: F.lower(F.translate(c, " \t\r\n", ""))
    departure = (
        F.when(F.col("given_label").isNull(), "missing").when(plain("given_label") == plain("guide_label"), "spelling").otherwise("different")
    )
    departs = (F.col("guide_label") != NEEDS_MODEL) & ~F.col("given_label").eqNullSafe(F.col("guide_label"))
    return (
        tagged.select("product_id", "labelled_at", "annotator", "notes", F.inline(pairs))
        .where(departs)
        .select("product_id", "labelled_at", "annotator", "target", "given_label", "guide_label", departure.alias("departure"), "notes")
    )
