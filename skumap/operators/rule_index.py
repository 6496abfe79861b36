"""Tag listings by the stored rules of thousands of clients at once.

Compiling rules into one ``CASE`` expression suits a few dozen of them. Here
rules stay a table instead, indexed by the first three letters of a term that a match needs.
Every listing looks up its own letter triples once, and only rules found that way are
tested in full. The work for a listing thus grows with the rules its text
resembles, not with the number of clients or rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumap.functions.prices import parse_price
from skumap.functions.text import fold_case, letter_runs
from skumap.operators.rules import NEEDS_MODEL

GRAM = 3


def index_rules(rules: DataFrame) -> DataFrame:
    """One row for each way an active rule can be found: client, field and the letters to look up.

    A rule with ``all_terms`` is found by the longest of them, else by each of its
    ``any_terms``. Rules that a price alone can meet, and those found by terms of fewer than three letters,
    have empty letters, which every listing of the client looks up. So have the
    misses: one row per client and target, behind all rules.
    """
    terms = lambda name: F.transform(F.filter(F.coalesce(name, F.array().cast("array<string>")), lambda t: t.isNotNull()), lambda t: F.lower(t))
    active = rules.where("active").withColumns(
        {
            "all_terms": terms("all_terms"),
            "any_terms": terms("any_terms"),
            "match_field": F.when(F.col("match_field") == "brand", "brand").otherwise("product_name"),
            "terms_or_price": F.coalesce("terms_or_price", F.lit(False)),
            "priced": F.col("price_min").isNotNull() | F.col("price_max").isNotNull(),
            "miss": F.lit(False),
        }
    )
    by_length = F.array_sort(F.transform("all_terms", lambda t: F.struct(-F.length(t), t.alias("term"))))
    needed = F.when(F.size("all_terms") > 0, F.array(F.get(by_length, F.lit(0))["term"])).otherwise(F.col("any_terms"))
    letters = F.transform(needed, lambda t: F.when(F.length(t) >= GRAM, F.substring(t, 1, GRAM)).otherwise(""))
    by_price = (F.size(needed) == 0) | (F.col("terms_or_price") & F.col("priced"))
    found_by = F.when(by_price, F.array(F.lit(""))).otherwise(F.array_distinct(letters))
    columns = ["client_code", "target", "miss", "priority", "rule_id", "label", "match_field", "all_terms", "any_terms", "priced", "price_min", "price_max", "min_inclusive", "max_inclusive", "terms_or_price"]
    found = active.select(*columns, F.explode(found_by).alias("letters"))
    misses = active.select("client_code", "target").distinct().withColumns({"miss": F.lit(True), "label": F.lit(NEEDS_MODEL), "letters": F.lit("")})
    return found.unionByName(misses, allowMissingColumns=True).withColumn("letters_of", F.when(F.col("letters") == "", "").otherwise(F.col("match_field")))


def _letters(field: str) -> Column:
    return F.transform(letter_runs(field, GRAM), lambda run: F.struct(F.lit(field).alias("letters_of"), run.alias("letters")))


def _holds() -> Column:
    text = F.when(F.col("match_field") == "brand", F.col("brand")).otherwise(F.col("product_name"))
    worded = (F.size("all_terms") > 0) | (F.size("any_terms") > 0)
    words = F.forall("all_terms", lambda t: F.contains(text, t)) & ((F.size("any_terms") == 0) | F.exists("any_terms", lambda t: F.contains(text, t)))
    above = F.when(F.col("min_inclusive"), F.col("price") >= F.col("price_min")).otherwise(F.col("price") > F.col("price_min"))
    below = F.when(F.col("max_inclusive"), F.col("price") <= F.col("price_max")).otherwise(F.col("price") < F.col("price_max"))
    price = F.col("price").isNotNull() & (F.col("price_min").isNull() | above) & (F.col("price_max").isNull() | below)
    words, price = F.coalesce(text.isNotNull() & words, F.lit(False)), F.coalesce(price, F.lit(False))
    either, both = (worded & words) | (F.col("priced") & price), (~worded | words) & (~F.col("priced") | price)
    return F.col("miss") | F.when(F.col("terms_or_price"), either).otherwise(both)


def tag_by_own_rules(listings: DataFrame, rules: DataFrame, keys: tuple[str, ...] = ("upload_id", "line_no"), price_col: str = "actual_price") -> DataFrame:
    """Label every listing by the stored rules of its own client, the first match by priority, then rule id.

    ``listings`` needs ``keys``, client_code, product_name, brand and the raw price. Returns ``keys``,
    client_code, target, label and rule_id: one row per listing and target of its client, with
    ``Needs_ML_Prediction`` and no rule id for a miss. Repeated listings are tagged once and
    returned as often as they came. Listings of clients without active rules give no rows.

    Listings are shuffled once; Spark broadcasts the index while it is small and
    joins by client and letters when it isn't.
    """
    fields = {"client_code": F.col("client_code"), "product_name": fold_case("product_name"), "brand": fold_case("brand"), "price": parse_price(price_col)}
    listing = [*keys, *fields]
    once = listings.select(*keys, *[c.alias(n) for n, c in fields.items()]).groupBy(*listing).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    always = F.array(F.struct(F.lit("").alias("letters_of"), F.lit("").alias("letters")))
    looked_up = once.select("*", F.inline(F.concat(always, _letters("product_name"), _letters("brand"))))
    matches = looked_up.join(index_rules(rules), ["client_code", "letters_of", "letters"]).where(_holds())
    first = F.min(F.struct("miss", "priority", "rule_id", "label")).alias("first")
    labels = matches.groupBy(*listing, "copies", "target").agg(first)
    return labels.select(*keys, "client_code", "target", "first.label", "first.rule_id", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
