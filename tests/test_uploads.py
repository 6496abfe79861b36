"""From uploads to reports, rule effects, further clients and the standing catalog. All rows are made up for the tests."""

import itertools

import pytest
from pyspark.sql import functions as F

from skumap.operators import catalog
from skumap.operators.labels import training_corpus
from skumap.operators.rules import rule_effects
from skumap.sources.schemas import RAW_LISTINGS_SCHEMA
from skumap.sources.tables import fresh_dir
LABELLED = (
    "product_id string, product_name string, about_product string, actual_price string, "
    "client_a_category string, client_b_department string, client_b_price_tier string"
)


def labelled(spark):
    kinds = [("usb cable", "Electronics > Cables > USB", "Electronics"), ("steel kettle", "Home > Kitchen > Kettles", "Home"), ("desk lamp", "Home > Light > Lamps", "Home")]
    rows = [(f"P{i}", f"{n} {i}", n, str(100 * i + 50), path, dept, "Value" if i < 15 else "Premium") for i in range(30) for n, path, dept in [kinds[i % 3]]]
    return spark.createDataFrame(rows, LABELLED)


def listings(spark, lines):
    """Lines given as (upload, line, product, name, price)."""
    day = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("upload_id") * 86_400 + F.col("line_no"))
    table = spark.createDataFrame(lines, "upload_id long, line_no int, product_id string, product_name string, actual_price string")
    filled = table.withColumns({"about_product": F.col("product_name"), "seller_id": F.lit(1).cast("long"), "listed_at": day, "ingested_at": day})
    missing = {c: F.lit(None).cast("string") for c in RAW_LISTINGS_SCHEMA.fieldNames() if c not in filled.columns}
    return filled.withColumns(missing).select(*RAW_LISTINGS_SCHEMA.fieldNames())


def test_rule_effects_equal_brute_force(spark):
    terms, prices = ["usb", "cable", "kettle", "pro"], [None, 50.0, 500.0]
    rules = []
    for i, (term, low, other) in enumerate(itertools.product(terms, prices, [None, "steel"])):
        rules.append((i, "CD"[i % 2], ["category", "department"][i // 2 % 2], "product_name", i % 5, f"label {i}", [term], [other] if other else [], low, None, True if low else None, None, i % 7 == 0, i % 3 != 0))
    kind = (
        "rule_id long, client_code string, target string, match_field string, priority int, label string, all_terms array<string>, any_terms array<string>, "
        "price_min double, price_max double, min_inclusive boolean, max_inclusive boolean, terms_or_price boolean, active boolean"
    )
    names = [None, "USB cable pro", "steel kettle", "kettle pro steel", "lamp", "cable"]
    lines = [(1, i, "P", n, p) for i, (n, p) in enumerate(itertools.product(names, ["50", "499.5", "500", "n/a"]))] * 2

    def holds(rule, name, price):
        text = name is not None and all(t in name.lower() for t in rule[6]) and (not rule[7] or any(t in name.lower() for t in rule[7]))
        if rule[8] is None:
            return text
        dear = price != "n/a" and float(price) >= rule[8]
        return text or dear if rule[12] else text and dear

    expected = {}
    for rule in rules:
        rivals = [r for r in rules if r[13] and r[0] != rule[0] and r[1:3] == rule[1:3]]
        found = [[(r[4], r[0]) for r in rivals if holds(r, n, p)] for _, _, _, n, p in lines if holds(rule, n, p)]
        expected[rule[0]] = (len(found), sum(all(r > (rule[4], rule[0]) for r in f) for f in found), sum(not f for f in found))
    got = rule_effects(listings(spark, lines), spark.createDataFrame(rules, kind)).collect()
    assert {r.rule_id: (r.matched_rows, r.deciding_rows, r.sole_rows) for r in got} == expected


def test_merging_a_batch_again_changes_nothing(spark):
    lines = [(1, 1, "P1", "old name", "5"), (1, 2, None, "no id", "5"), (2, 1, "P1", "new name", "6"), (2, 2, "P2", "other", "x"), (3, 1, "P2", "last", "7")]
    root = fresh_dir(spark, "catalog")
    for upload in (2, 1, 2, 3, 1):
        catalog.add_to_store(listings(spark, [x for x in lines if x[0] == upload]), root)
    got = {r.product_id: (r.product_name, r.actual_price, r.upload_count) for r in catalog.catalog_table(catalog.read_store(spark, root)).collect()}
    assert got == {"P1": ("new name", 6.0, 2), "P2": ("last", 7.0, 2)}
