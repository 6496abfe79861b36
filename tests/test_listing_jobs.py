import pytest
from pyspark.sql import functions as F

from skumap.operators import catalog
from skumap.plans import listing_jobs as lj
from skumap.sources.tables import fresh_dir, read_table
from tests.conftest import assert_same_rows, data_dirs, duck

NAMES = [
    "clean_listings", "quarantine_unpriced", "price_parse_audit", "dedupe_listings",
    "validate_uploads", "upsert_listing_catalog", "tag_current_catalog", "price_change_log",
    "seller_concentration",
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = data_dirs(data_root)[scale]
    job = getattr(lj, name)
    sql = getattr(lj, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))


def test_clean_and_quarantine_account_for_every_row(spark, data_root):
    data_dir = data_dirs(data_root)["odd"]
    raw = read_table(spark, data_dir, "raw_listings").count()
    assert lj.clean_listings(spark, data_dir).count() + lj.quarantine_unpriced(spark, data_dir).count() == raw


def test_missing_input_fails(spark, tmp_path):
    with pytest.raises(Exception):
        lj.clean_listings(spark, str(tmp_path / "absent")).count()


def test_upsert_one_upload_at_a_time_and_remerge(spark, data_root):
    data_dir = data_dirs(data_root)["odd"]
    raw = read_table(spark, data_dir, "raw_listings")
    order = [
        r.upload_id
        for r in raw.groupBy("upload_id").agg(F.min("ingested_at").alias("t")).orderBy("t", "upload_id").collect()
    ]
    state = None
    for upload in order:
        state = catalog.upsert(state, raw.where(F.col("upload_id") == upload), fresh_dir(spark, "catalog-test"))
    once = catalog.upsert(None, raw, fresh_dir(spark, "catalog-test"))
    expected = catalog.catalog_table(once).toPandas()
    assert_same_rows(catalog.catalog_table(state), expected)
    again = catalog.upsert(state, raw.where(F.col("upload_id") == order[0]), fresh_dir(spark, "catalog-test"))
    assert_same_rows(catalog.catalog_table(again), expected)


def test_price_change_log_small_case(spark):
    from datetime import datetime

    # Made-up listing lines: one product seen in three uploads, one price repeat.
    t = [datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    rows = [
        (1, 1, "PA", "₹1,000", t[0]), (1, 2, "PA", "1100", t[1]),
        (2, 1, "PA", "1100", t[2]), (3, 1, "PA", "call for price", t[3]), (3, 2, "PA", "900", t[3]),
        (2, 5, "PB", "50", t[0]), (None, 9, None, "70", t[0]),
    ]
    df = spark.createDataFrame(rows, "upload_id long, line_no int, product_id string, actual_price string, ingested_at timestamp")
    got = [(r.product_id, r.previous_upload_id, r.upload_id, r.previous_price, r.price, r.change) for r in catalog.price_changes(df).collect()]
    assert got == [("PA", 2, 3, 1100.0, 900.0, -200.0)]


def test_seller_shares_small_case(spark):
    rows = [("A", 1), ("A", 1), ("A", 2), ("A", None), ("B", 3), (None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "cat string, seller_id bigint")
    got = sorted(
        (tuple(r) for r in catalog.seller_shares(df, "cat").collect()),
        key=lambda r: (str(r[0]), str(r[1])),
    )
    assert got == [
        ("A", 1, 2, 4, 3, 0.5, True),
        ("A", 2, 1, 4, 3, 0.25, False),
        ("A", None, 1, 4, 3, 0.25, False),
        ("B", 3, 1, 1, 1, 1.0, True),
        (None, 1, 2, 2, 1, 1.0, True),
    ]


def test_distinct_rows_are_found_in_small_parts(spark, data_root, monkeypatch):
    seen, names = [], list(lj.SMALL_PARTS)
    settings = lambda: [spark.conf.get(name) for name in names]
    before, write = settings(), lj.write_table
    monkeypatch.setattr(lj, "write_table", lambda *a: seen.append(settings()) or write(*a))
    lj.dedupe_listings(spark, data_dirs(data_root)["odd"])
    assert seen == [list(lj.SMALL_PARTS.values())] and settings() == before != seen[0]
