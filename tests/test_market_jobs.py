"""Market comparisons against DuckDB SQL, and by hand-worked rows. Rows not read from the tables are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skumap.functions.prices import parse_price_decimal
from skumap.operators import labels, market
from skumap.operators.insights import read_tagged_export
from skumap.plans import market_jobs
from skumap.sources.tables import fresh_dir, read_table
from tests.conftest import assert_same_rows, data_dirs, duck

NAMES = ["run_vs_market", "segment_price_trends", "price_outliers", "brand_discounts", "audit_labels_by_guide"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = data_dirs(data_root)[scale]
    assert_same_rows(getattr(market_jobs, name)(spark, data_dir), duck(data_dir, getattr(market_jobs, name.upper() + "_SQL")), float_tol=1e-9)


def export(spark, rows):
    """Rows of (run, path, price)."""
    table = spark.createDataFrame([(r, f"P{i}", "x", p, path) for i, (r, path, p) in enumerate(rows)], "run_id long, product_id string, product_name string, actual_price string, predicted_clienta_category string")
    return read_tagged_export(table)


def uploads(spark, days):
    return spark.createDataFrame([(k, datetime(2026, m, d, 12)) for k, (m, d) in days.items()], "upload_id long, uploaded_at timestamp")


def test_shares_of_a_run_beside_the_market(spark):
    rows = [(1, "A > B", "10"), (1, "A > B", "30"), (1, "A > C", None), (2, "A > C", "5"), (2, None, "9")]
    got = {(r.run_id, r.cat_level_2): r for r in market.run_vs_market(export(spark, rows)).collect()}
    assert got.keys() == {(1, "B"), (1, "C"), (2, "B"), (2, "C")}
    assert [got[2, "B"].run_products, got[2, "B"].representation, got[2, "B"].run_avg_price, got[2, "B"].market_avg_price] == [0, 0.0, None, 20.0]
    assert got[1, "B"].run_share == 2 / 3 and got[1, "B"].market_share == 0.5 and got[1, "C"].run_avg_price is None


def test_price_index_starts_at_one(spark):
    rows = [(1, "A > B", "100"), (1, "A > B", "300"), (2, "A > B", "250"), (3, "A > B", "7")]
    got = market.segment_price_trends(export(spark, rows), uploads(spark, {1: (1, 31), 2: (3, 1)})).orderBy("month").collect()
    assert [(r.month, r.product_count, r.avg_price, r.price_index) for r in got] == [(date(2026, 1, 1), 2, 200.0, 1.0), (date(2026, 3, 1), 1, 250.0, 1.25)]


def test_only_prices_far_outside_the_quartiles_are_listed(spark):
    rows = [(1, "A > B", p) for p in ("100", "110", "120", "130", "1200")] + [(1, "A > C", p) for p in ("100", "110", "120", "130", "190")]
    got = market.price_outliers(export(spark, rows)).collect()
    assert [(r.actual_price, r.median_price, r.low_limit, r.high_limit) for r in got] == [(1200.0, 120.0, 50.0, 190.0)]


def test_price_history_grows_run_by_run(spark, data_root):
    data_dir = data_dirs(data_root)["odd"]
    table, arrived = read_tagged_export(read_table(spark, data_dir, "tagged_exports")), read_table(spark, data_dir, "uploads")
    root = fresh_dir(spark, "price-summaries")
    last = table.agg(F.max("run_id")).first()[0]
    market.store_price_summaries(table.where(F.col("run_id") == last), root)
    market.store_price_summaries(table.where(F.col("run_id") < last), root)
    market.store_price_summaries(table.where(F.col("run_id") == last), root)  # again, which changes nothing
    order = {r.upload_id: (r.uploaded_at, r.upload_id) for r in arrived.collect()}
    rows = table.where("cat_level_1 IS NOT NULL AND actual_price IS NOT NULL").collect()
    rows = [r for r in rows if r.run_id in order]
    expected = {(k, c) for k in {r.run_id for r in rows} for c in {r.cat_level_1 for r in rows if order[r.run_id] <= order[k]}}
    got = {(r.run_id, r.cat_level_1): r for r in market.market_price_history(spark, root, arrived).collect()}
    assert got.keys() == expected
    for (run, category), r in got.items():
        prices = sorted(x.actual_price for x in rows if x.cat_level_1 == category and order[x.run_id] <= order[run])
        assert (r.priced_rows, r.min_price, r.max_price) == (len(prices), prices[0], prices[-1]) and abs(r.avg_price - sum(prices) / len(prices)) < 1e-6
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(prices) if x == q]
            assert min(abs(i - p * len(prices)) for i in ranks) <= max(1, 0.01 * len(prices))


def test_brand_totals_are_exact(spark):
    lines = [(1, 1, "P1", "usb cable", " Acme", "₹1,000", "750"), (1, 2, "P2", "phone", "ACME ", "0.10", "0.075"), (1, 3, "P3", "phone", " ", "5", "4"), (1, 4, "P4", "phone", "acme", "0", "4")]
    lines += [(0, 9, "P1", "kettle", "old", "1", "1")]
    table = spark.createDataFrame(lines, "upload_id long, line_no int, product_id string, product_name string, brand string, actual_price string, discounted_price string")
    got = market.brand_discounts(table.withColumn("ingested_at", F.timestamp_seconds("upload_id"))).collect()
    assert [tuple(r) for r in got] == [("acme", "Electronics", 2, Decimal("1000.1"), Decimal("750.075"), 0.25)]


def test_decimal_prices_keep_nine_places(spark):
    texts = {"₹1,39,900": "139900", " 0.0000000005": "0.000000001", "-0.0000000005": "-0.000000001", "1.099e+03": "1099", "12d": None, "nan": None, None: None, "9" * 29: "9" * 29, "9" * 30: None, "1999.999999999": "1999.999999999"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_price_decimal("t").alias("p")).collect()
    assert {r.t: r.p for r in rows} == {t: p and Decimal(p) for t, p in texts.items()}


def test_departures_from_the_guide(spark):
    rows = [("P1", "webcam", "100", "Computing > Accessories > Webcams", "electronics ", None, "why"), ("P2", "lamp", "x", "A", "B", "VALUE", None)]
    table = spark.createDataFrame(rows, "product_id string, product_name string, actual_price string, client_a_category string, client_b_department string, client_b_price_tier string, notes string")
    got = labels.guide_departures(table.withColumns({"labelled_at": F.lit(None).cast("timestamp"), "annotator": F.lit("ann")})).collect()
    assert {(r.product_id, r.target, r.departure, r.notes) for r in got} == {("P1", "clientb_department", "spelling", "why"), ("P1", "clientb_price_tier", "missing", "why")}
