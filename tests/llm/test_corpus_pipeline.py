"""The corpus pipeline over the smallest data folder, and what each stage does with planted documents.

The planted documents, their insults and their menus are made up for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skumap.sources.tables import read_table, table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
MENU = "home | about us | contact"


def test_pipeline_keeps_clean_documents_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names and 0.7 * docs.count() < kept.count() <= docs.count()
    result = corpus_pipeline.run(spark, folder)
    assert result.where("NOT round_trip OR n_tokens != size(token_ids)").count() == 0
    assert result.join(docs, "doc_id", "left_anti").count() == 0 and result.groupBy("doc_id").count().where(F.col("count") > 1).count() == 0


def _store(spark, folder, texts, labels, items):
    docs = [(i, text, "en", source, len(text or "")) for i, text, source in texts]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(table_path(folder, "documents"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(table_path(folder, "benchmark"))
    return folder


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = np.random.default_rng(11)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    words = ["".join(rng.choice(syllables, 3)) for _ in range(4000)]
    draw = lambda n: " ".join(rng.choice(words, n))
    texts = [(i, draw(60), f"site {i % 9}") for i in range(200)]
    texts += [(i, f"{draw(20)} you vile wretchling {draw(20)} vile wretchling", f"site {i % 9}") for i in range(200, 300)]
    texts += [(i, f"{MENU}\n{draw(40)}\n{draw(5)}", "menus") for i in range(300, 310)]
    base = draw(100).split()
    texts += [(400, " ".join(base), "a"), (401, " ".join(base[:50] + ["changed"] + base[51:]), "b"), (402, " ".join(base), None)]
    item = draw(30)
    texts += [(500, f"{draw(20)} {item.upper()} {draw(20)}", "a"), (501, f"{draw(300)} {' '.join(item.split()[:13])} {draw(100)}", "a")]
    texts += [(600, None, "a"), (601, "", None), (602, "x " * 60_000, "b"), (603, texts[0][1][::-1], "b"), (603, texts[0][1][::-1], "b")]
    labels = [(i, 1, int(i >= 200)) for i in [*range(150), *range(200, 275)]] + [(None, None, None), (601, None, None)]
    return _store(spark, str(tmp_path_factory.mktemp("planted")), texts, labels, [(1, item), (2, None), (None, "a")])


def test_each_stage_drops_what_it_is_for_and_nothing_else(spark, planted):
    docs = read_table(spark, planted, "documents")
    stages = dict(corpus_pipeline.STAGES)
    everything = sorted(r.doc_id for r in docs.select("doc_id").collect())
    dropped = {"toxicity": set(range(200, 300)), "near copies": {401, 402}, "decontamination": {500}}
    for name, ids in dropped.items():
        kept = sorted(r.doc_id for r in stages[name](spark, docs, planted).collect())
        assert kept == [i for i in everything if i not in ids], name
    before = {r.doc_id: r.text for r in docs.collect()}
    after = stages["line dedup"](spark, docs, planted).collect()
    assert sorted(r.doc_id for r in after) == everything
    for r in after:
        expected = before[r.doc_id].removeprefix(MENU + "\n") if 300 <= r.doc_id < 310 else before[r.doc_id]
        assert r.text == expected and r.n_chars == (None if expected is None else len(expected)), r.doc_id

    left = corpus_pipeline.run(spark, planted).collect()
    assert sorted(r.doc_id for r in left) == [i for i in everything if not any(i in ids for ids in dropped.values())]
    assert all(r.round_trip and bool(r.n_tokens) == bool(before[r.doc_id]) for r in left)


def test_empty_tables_go_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, _store(spark, str(tmp_path), [], [], [])).count() == 0
