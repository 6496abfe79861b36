import math

import pytest
import regex
from skumap.plans import label_jobs as lb
from skumap.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dirs, duck

NAMES = [
    "rule_precision", "label_conflicts", "label_path_profile", "head_class_weights", "price_standardized",
    "product_tokens", "term_idf", "text_tfidf",
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = data_dirs(data_root)[scale]
    assert_same_rows(getattr(lb, name)(spark, data_dir), duck(data_dir, getattr(lb, name.upper() + "_SQL")))
