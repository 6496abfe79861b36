"""Edge cases of the column functions and small operators, on rows built here."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from skumap.functions import parse_price, round_money, split_label_path, split_tagged_path
from skumap.operators import insights, rules
from skumap.sources.tables import WRITE_SETTINGS, Scratch, child_names, fresh_dir, write_table

PRICES = [
    ("₹1,099", 1099.0), ("₹1,39,900", 139900.0), ("₹499.50", 499.5), (" 12 ", 12.0), ("1e3", 1000.0),
    ("-5", -5.0), ("1.099e+03", 1099.0), ("\t7\n", 7.0), ("", None), (None, None), ("nan", None), ("NaN", None),
    ("12d", None), ("1_000", None), ("$5", None), ("Rs. 5", None), ("inf", None), ("call for price", None),
    ("N/A", None), ("None", None), ("₹ 2,499", 2499.0), ("0", 0.0), (".5", 0.5), ("5.", 5.0),
]


def test_parse_price(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICES], "t string")
    got = [r.p for r in df.select(parse_price("t").alias("p")).collect()]
    assert got == [p for _, p in PRICES]


def test_round_money_half_even_on_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.345,)], "x double")
    assert [r.y for r in df.select(round_money("x").alias("y")).collect()] == [0.12, 1.01, 2.35]


RULE_CASES = [
    ("Balanced Headphone", "1999", "Audio > Headphones > Over-Ear (Noise Cancelling)", "Electronics", "Value"),
    ("Wired Headphone", "2000", "Mobile > Phones > Value Tier", "Electronics", "Mid-Range"),
    ("Bluetooth Speaker Pro", "8000", "Audio > Speakers > Portable Bluetooth", "Electronics", "Mid-Range"),
    ("Mechanical Keyboard", "8001", "Computing > Accessories > Keyboards (Mechanical)", "Electronics", "Premium"),
    ("Keyboard, Mechanical", "3000", "Needs_ML_Prediction", "Electronics", "Mid-Range"),
    ("Webcam", "50000", "Computing > Accessories > Webcams", "Electronics", "Premium"),
    ("Waterproof Shoes", "900", "Mobile > Phones > Premium Tier", "Apparel & Accessories", "Value"),
    ("Phone", "19999", "Mobile > Phones > Value Tier", "Electronics", "Premium"),
    ("Phone", "20000", "Mobile > Phones > Mid-Tier", "Electronics", "Premium"),
    ("Phone", "40000", "Mobile > Phones > Mid-Tier", "Electronics", "Premium"),
    ("Phone", "40001", "Mobile > Phones > Premium Tier", "Electronics", "Premium"),
    ("Phone", None, "Mobile > Phones > Value Tier", "Electronics", None),
    ("Kettle with Cable", "700", "Needs_ML_Prediction", "Electronics", "Value"),
    ("Women's Scarf", "500", "Needs_ML_Prediction", "Needs_ML_Prediction", "Value"),
    (None, "45000", "Mobile > Phones > Premium Tier", "Needs_ML_Prediction", "Premium"),
]


def test_production_rules(spark):
    df = spark.createDataFrame([(n, p) for n, p, *_ in RULE_CASES], "product_name string, actual_price string")
    got = rules.tag_by_rules(df).collect()
    for row, (_, _, cat, dept, tier) in zip(got, RULE_CASES):
        assert (row.rule_based_clienta_category, row.rule_based_clientb_department, row.rule_based_clientb_price_tier) == (cat, dept, tier)
    miss = [r for r in got if r.rule_based_clienta_category == rules.NEEDS_MODEL][0]
    assert (miss.clienta_level_1, miss.clienta_level_2, miss.clienta_level_3) == (rules.NEEDS_MODEL, None, None)


def test_guide_rules_differ(spark):
    df = spark.createDataFrame([("Keyboard, Mechanical", "3000"), ("Phone", "45000"), ("Women's Scarf", "10")], "product_name string, actual_price string")
    got = [(r.guide_clienta_category, r.guide_clientb_department) for r in rules.tag_by_guide_rules(df).collect()]
    assert got == [
        ("Computing > Accessories > Keyboards (Mechanical)", "Electronics"),
        ("Mobile > Phones > Mid-Tier", "Electronics"),
        ("Needs_ML_Prediction", "Apparel & Accessories"),
    ]


def test_paths(spark):
    df = spark.createDataFrame([("A > B > C > D",), ("A > B",), ("A>B",), (None,)], "p string")
    full = [r.a for r in df.select(split_label_path("p").alias("a")).collect()]
    assert full[:3] == [["A", "B", "C", "D"], ["A", "B"], ["A>B"]] and full[3] is None
    levels = insights.export_levels(df.withColumn("actual_price", F.lit("1")), "p").collect()
    assert [(r.cat_level_1, r.cat_level_2, r.cat_level_3) for r in levels] == [
        ("A", "B", "C > D"), ("A", "B", "N/A"), ("A>B", "N/A", "N/A"), (None, "N/A", "N/A"),
    ]
    assert df.select(split_tagged_path("p").alias("a")).first().a == ["A", "B", "C > D"]


def _export(spark, prices, cat="X"):
    rows = [(1, f"P{i}", "name", None if p is None else str(p), f"{cat} > Y > Z") for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "run_id long, product_id string, product_name string, actual_price string, predicted_clienta_category string")
    return insights.read_tagged_export(df)


def test_quartiles_and_stats(spark):
    df = _export(spark, [1, 2, 3, 10])
    q = insights.price_quartiles(df).first()
    assert (q.q1, q.q2, q.q3) == (1.75, 2.5, 4.75)
    s = insights.price_stats(df).first()
    assert (s.mean_price, s.median_price, s.min_price, s.max_price, s.price_count) == (4.0, 2.5, 1.0, 10.0, 4)


def test_category_without_prices(spark):
    s = insights.price_stats(_export(spark, [None, None])).first()
    assert s.price_count == 0 and s.mean_price is None and s.median_price is None


def test_density_bandwidth_and_values(spark):
    rows = insights.price_density(_export(spark, [1, 2, 3])).orderBy("point_index").collect()
    assert len(rows) == 100
    h = (1 - rows[0].price) / 2
    assert math.isclose(h, 0.802742, abs_tol=1e-6)
    assert math.isclose(rows[-1].price, 3 + 2 * h, rel_tol=1e-9)
    for r in rows:
        expected = sum(math.exp(-0.5 * ((r.price - v) / h) ** 2) for v in (1, 2, 3)) / (3 * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, expected, rel_tol=1e-9)
    at_two = sum(math.exp(-0.5 * ((2 - v) / h) ** 2) for v in (1, 2, 3)) / (3 * h * math.sqrt(2 * math.pi))
    assert math.isclose(at_two, 0.318156, abs_tol=1e-6)


def test_density_skips_single_or_constant(spark):
    assert insights.price_density(_export(spark, [5])).count() == 0
    assert insights.price_density(_export(spark, [5, 5])).count() == 0


def test_volume_class_example(spark):
    counts = {"Home": 515, "Electronics": 265, "Mobile": 125, "Computing": 19, "Stationery": 6}
    rows = [(1, f"P{c}{i}", "n", "1", f"{c} > A > B") for c, n in counts.items() for i in range(n)]
    df = insights.read_tagged_export(
        spark.createDataFrame(rows, "run_id long, product_id string, product_name string, actual_price string, predicted_clienta_category string")
    )
    shares = insights.category_share(df)
    got = {r.cat_level_1: (round(r.share, 4), r.volume_class) for r in insights.volume_class(shares).collect()}
    assert got["Home"] == (0.5538, "high_volume") and got["Computing"][1] == "niche" and got["Stationery"][1] == "niche"
    last = shares.orderBy(F.desc("rank")).first()
    assert last.cumulative_share == 1.0


def test_top_k_tie_at_cut(spark):
    rows = [(1, f"P{c}{i}", "n", "1", f"{c} > A > B") for c in "ABCDEFG" for i in range(3)]
    df = insights.read_tagged_export(
        spark.createDataFrame(rows, "run_id long, product_id string, product_name string, actual_price string, predicted_clienta_category string")
    )
    assert [r.cat_level_1 for r in insights.largest_categories(df, 5).orderBy("rank").collect()] == list("ABCDE")
    low = insights.lowest_priced(insights.category_mean_price(df)).orderBy("rank").collect()
    assert [(r.cat_level_1, r.rank) for r in low] == [("C", 1), ("D", 2), ("E", 3), ("F", 4), ("G", 5)]


def test_empty_input(spark):
    df = _export(spark, [])
    facts = insights.report_facts(df).first()
    assert facts.total_products == 0 and facts.top_categories == [] and facts.price_stats == []
    assert insights.hierarchy_rollup(df).count() == 0


def test_stored_tables_leave_no_shuffle_files_and_go_when_dropped(spark):
    settings = {name: spark.conf.get(name, None) for name in WRITE_SETTINGS}
    scratch = Scratch(spark)
    rows = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: sum(f.getName().startswith("shuffle_") for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(blocks.getAllFiles()))
    before = shuffled()
    table = scratch.store(rows, "scratch-test")
    for _ in range(50):  # files go in the background
        if shuffled() > before:
            time.sleep(0.1)
    assert shuffled() <= before and table.count() == 7
    assert {name: spark.conf.get(name, None) for name in WRITE_SETTINGS} == settings
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    scratch.drop(table)
    assert child_names(spark, folder) == []
    kept = write_table(rows, fresh_dir(spark, "scratch-test"))
    with pytest.raises(ValueError):
        scratch.drop(kept)
    assert kept.count() == 7
