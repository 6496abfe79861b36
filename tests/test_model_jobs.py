"""Classifier heads: no SQL can state a forest's output, so these tests check
held-out quality, label sets, row preservation, the manifest and save/load."""

import numpy as np
import pytest
from skumap.plans.rule_jobs import tagged_listings
from tests.conftest import data_dirs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_dirs(data_root)["sf0.01"]


def test_unseen_parent_encodes_to_zeros(spark):
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    fit = spark.createDataFrame([("a",), ("b",)], ["p"])
    indexer = StringIndexer(inputCol="p", outputCol="i", handleInvalid="keep", stringOrderType="alphabetAsc").fit(fit)
    encoder = OneHotEncoder(inputCol="i", outputCol="v", dropLast=True).fit(indexer.transform(fit))
    apply = spark.createDataFrame([("a",), ("b",), ("z",)], ["p"])
    vecs = {r.p: r.v.toArray().tolist() for r in encoder.transform(indexer.transform(apply)).collect()}
    assert vecs == {"a": [1.0, 0.0], "b": [0.0, 1.0], "z": [0.0, 0.0]}
