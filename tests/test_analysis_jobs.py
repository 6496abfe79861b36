import pytest
from pyspark.sql import functions as F

from skumap.plans import analysis_jobs as aj
from tests.conftest import assert_same_rows, data_dirs, duck

NAMES = [
    "read_tagged_export", "catalog_size", "hierarchy_counts", "run_hierarchy_counts", "hierarchy_rollup",
    "opportunity_matrix", "notable_segments", "price_stats", "category_share", "run_category_share",
    "volume_class", "price_positioning", "white_space", "price_band_gaps", "category_mean_price",
    "highest_priced_categories", "lowest_priced_categories", "largest_categories", "top_category_counts",
    "top_segments", "price_quartiles", "price_density", "report_facts", "run_report_facts",
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = data_dirs(data_root)[scale]
    job = getattr(aj, name)
    sql = getattr(aj, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql), float_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preview_is_first_five(spark, data_root, scale):
    data_dir = data_dirs(data_root)[scale]
    got = aj.tagged_preview(spark, data_dir).collect()
    expected = duck(data_dir, aj.TAGGED_PREVIEW_SQL)
    assert [(r.product_id, r.run_id) for r in got] == list(zip(expected.product_id, expected.run_id))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error(spark, data_root, scale):
    data_dir = data_dirs(data_root)[scale]
    approx = {r.cat_level_1: r for r in aj.price_quartiles_approx(spark, data_dir).collect()}
    prices = (
        aj.export(spark, data_dir)
        .where(F.col("cat_level_1").isNotNull() & F.col("actual_price").isNotNull())
        .groupBy("cat_level_1")
        .agg(F.sort_array(F.collect_list("actual_price")).alias("v"))
        .collect()
    )
    assert {r.cat_level_1 for r in prices} == set(approx)
    for r in prices:
        n = len(r.v)
        got = approx[r.cat_level_1]
        assert got.priced_rows == n
        slack = max(1, 0.01 * n)
        for p, q in ((0.25, got.q1), (0.5, got.q2), (0.75, got.q3)):
            ranks = [i + 1 for i, x in enumerate(r.v) if x == q]
            assert ranks, (r.cat_level_1, q)
            assert min(abs(k - p * n) for k in ranks) <= slack


def test_price_ladder(spark):
    from skumap.operators import insights

    # Made-up exports: (path, price, tier).
    rows = [("A > x", "1000", "Value"), ("A > y", "5000", "Value"), ("A", "n/a", "Luxury"), ("A", "3000", "Premium"), ("B > z", None, "Value"), (None, "1", "Value")]
    exports = spark.createDataFrame(rows, "predicted_clienta_category string, actual_price string, predicted_clientb_price_tier string")
    got = {tuple(r) for r in insights.category_price_ladder(insights.export_levels(exports)).collect()}
    assert got == {
        ("A", "Value", 2, 0.5, "Mid-Range"), ("A", "Mid-Range", 0, 0.0, "Mid-Range"), ("A", "Premium", 1, 0.25, "Mid-Range"), ("A", "Luxury", 1, 0.25, "Mid-Range"),
        ("B", "Value", 1, 1.0, None), ("B", "Mid-Range", 0, 0.0, None), ("B", "Premium", 0, 0.0, None),
    }
