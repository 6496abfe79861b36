"""Hard negatives, importance resampling and repeated bytes, against brute-force versions. All rows are made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from skumap.llm.hard_negatives import hard_negatives
from skumap.llm.importance import importance_sample
from skumap.llm.repeated_bytes import cut_repeated_bytes
from skumap.sources.tables import Scratch, child_names, shared_root

RNG = np.random.default_rng(5)


@pytest.mark.parametrize("block", [16_384, 37])
def test_hard_negatives(spark, block):
    vectors = [[float(x) for x in RNG.normal(0.1, 0.2, 6)] for _ in range(200)]
    rows = [(i, v, int(RNG.integers(3)), 0) for i, v in enumerate([*vectors, *vectors[:40]])]  # ties
    rows += [(300, None, 1, 0), (301, [0.1, None], 1, 0), (302, [math.nan], 1, 0), (303, [0.5], None, 0), (None, [0.5], 1, 0), (310, [0.9, 0.9], 7, 0), (320, [], 0, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score int").repartition(3)
    usable = [(i, [math.floor(256 * x) for x in v] + [0] * (6 - len(v)), y) for i, v, y, _ in rows if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for i, v, y in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == y][:5]:
            found = [s for s in scored if s[2] != y and -50 * p <= -100 * s[0] <= -95 * p][:3]
            expected |= {(i, j, n + 1, s[1], -p, -s[0]) for n, s in enumerate(found)}
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, block=block).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_sample(spark, longest):
    words = ["Tea", "cup", "ÄÖ", "7up", "dog", "sun", "x"]
    texts = [None, "", "-- !", "x", *["-".join(RNG.choice(words, n)) + "." for n in RNG.integers(1, 60, 150)], "a b " * 5000]
    target = ["tea cup\n", None, "CUP of tea, dog"]

    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), Counter(crc32(r.encode()) % 50 for r in runs)

    own = [features(t) for t in texts]
    s, t = sum((c for _, c in own), Counter()), sum((features(x)[1] for x in target), Counter())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = {}
    for i, (_, counts) in enumerate(own):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in counts.items())
        expected[i] = [counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, (n, _) in enumerate(own) if n >= 20), key=lambda i: (-expected[i][2], i))
    for n, i in enumerate(able[: 30 * len(able) // 100]):
        expected[i][3] = n + 1
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_sample(docs, wanted, longest=longest, buckets=50, percent=30)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == expected
    assert importance_sample(docs.limit(0), wanted).count() == 0 and importance_sample(docs, wanted.limit(0)).count() == len(texts)


@pytest.mark.parametrize("least", [8, 50])
def test_repeated_bytes(spark, least):
    pieces = ["".join(RNG.choice(list("abcdé 🙂"), n)) for n in (30, 60, 90, 200)]
    texts = ["".join(RNG.choice(pieces, 3)) + str(i) * (i % 3) for i in range(40)]
    texts += [None, "", "short", "z" * 3000, "z" * 90 + "y", "q" + "z" * 49, "q" + "z" * 50, *texts[:5], "".join(RNG.choice(list("ab"), 40_000))]
    seen, expected = {}, {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for q in range(len(data) - least + 1):
            if seen.setdefault(data[q : q + least], i) < i:
                gone[q : q + least] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[i] = (len(data), int(gone.sum()), int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1)), kept)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, name string").repartition(3)
    got = {r[0]: (*r[1:4], bytes(r.kept)) for r in cut_repeated_bytes(docs, least=least).collect()}
    assert got == expected
    assert cut_repeated_bytes(docs.limit(0)).count() == 0


def test_repeated_bytes_leave_only_the_table_they_return_from(spark):
    def stored():
        folders = ("shared-suffixes", "suffixes", "suffix-zones", "suffix-marks", "open-stretches", "repeated-stretches")
        return {name: len(child_names(spark, f"{shared_root(spark)}/skumap/{name}")) for name in folders}

    before = stored()
    docs = spark.createDataFrame([(1, "abc" * 30), (2, "abc" * 30 + "d")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in cut_repeated_bytes(docs).collect()} == {1: 0, 2: 90}
    assert stored() == before | {"repeated-stretches": before["repeated-stretches"] + 1}


def test_repeated_bytes_shuffle_open_stretches_once_a_step(spark, monkeypatch):
    scans, store = {}, Scratch.store

    def watched(scratch, df, name):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scans[name] = len(re.findall(r"Relation \[key#\w+,name#\w+,start#\w+\] parquet", plan))
        return store(scratch, df, name)

    monkeypatch.setattr(Scratch, "store", watched)
    before = len(child_names(spark, f"{shared_root(spark)}/skumap/repeated-names"))
    docs = spark.createDataFrame([(1, "abc" * 30), (2, "abc" * 30 + "d")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in cut_repeated_bytes(docs).collect()} == {1: 0, 2: 90}
    assert scans["repeated-stretches"] == 1 and max(scans.values()) == 1
    assert len(child_names(spark, f"{shared_root(spark)}/skumap/repeated-names")) == before
