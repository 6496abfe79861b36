"""Prepare the documents of a data folder for language-model training.

    spark-submit corpus_pipeline.py <data folder>

Stages, in order: drop toxic documents, take out lines that a source repeats,
keep one document of each group of near copies, drop documents contaminated
with benchmark items, and turn the rest into tokens. Each stage reads what the
one before it stored.

Documents with a null or empty text pass every stage and have no tokens. Documents without a source
count as one source. Rows that repeat an id are kept or dropped together. Empty tables give an empty result.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumap.llm import byte_bpe, decontamination, jobs, line_frequency, shingle_join, toxicity
from skumap.sources.tables import fresh_dir, read_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below the toxicity bound; the model learns from ``labels``."""
    score = toxicity.toxicity("text", jobs.toxicity_model(spark, data_dir))
    return docs.where(score < jobs.TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines their source repeats; ``n_chars`` follows the text."""
    cleaned = line_frequency.drop_frequent_lines(docs)
    return cleaned.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by four in five common five-word shingles, the one with the smallest id."""
    groups = shingle_join.similar_texts(docs, words=5, similarity=80)
    dropped = write_table(groups.where("doc_id != component_id").select("doc_id"), fresh_dir(spark, "near-copies"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is passages of benchmark items."""
    found = decontamination.benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), "_found")
    return found.where(~decontamination.is_contaminated("_found")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the very same text."""
    tokens = jobs.tokenizer_ranks()
    encoded = docs.withColumn("token_ids", byte_bpe.encode("text", tokens))
    same = byte_bpe.decode("token_ids", tokens) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), fresh_dir(spark, name.replace(" ", "-")))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("lang").agg(F.count("*"), F.sum("n_tokens")).show()
