"""Jobs over the corpus tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skumap.llm import byte_bpe, decontamination, exact_copies, importance, line_frequency, line_quality, passages, repeated_bytes, secret_scan, shingle_join, toxicity, warc
from skumap.sources.tables import fresh_dir, read_table

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
RANKS = "byte_bpe_multi_50k.tiktoken"


def _remainder(key: str, of: int):
    return F.crc32(F.col(key).cast("string").cast("binary")) % of


def tokenizer_ranks(folder: str | None = None) -> list[bytes]:
    """Tokens of the multilingual rank file in ``folder`` (default: $TOKENIZER_DIR)."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document: how many, and digests of their ids and of the decoded bytes."""
    tokens = tokenizer_ranks()
    encoded = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode("text", tokens).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", tokens), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of each is such."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), "found")
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hit_words").cast("long").alias("n_hit"),
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("found").alias("contaminated"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Model learnt from labelled documents outside the held-out third."""
    labels = read_table(spark, data_dir, "labels").where(_remainder("doc_id", 3) != 1)
    return toxicity.fit(toxicity.labelled_sample(read_table(spark, data_dir, "documents"), labels, "toxic", rows=toxicity.TRAINING_ROWS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those no label was learnt from."""
    score = toxicity.toxicity("text", toxicity_model(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select("doc_id", score.alias("score"))
    return scored.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_frequency.drop_frequent_lines(docs, dropped="n_dropped").select("doc_id", "source", "n_dropped", "text")


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many there are."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links between texts that share nine in ten three-word shingles."""
    return shingle_join.similar_texts(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what reading them back finds."""
    pages = read_table(spark, data_dir, "pages")
    path = fresh_dir(spark, "archives")
    warc.write_archives(pages, path)
    page_id = lambda column: F.regexp_extract(column, "^<urn:page:(.*)>$", 1).cast(pages.schema["page_id"].dataType)
    records = warc.read_archives(spark, path, payloads=False).where("gap IS NULL")
    return records.select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and where all of them stand."""
    found = secret_scan.find_secrets("text", secret_scan.word_ranks(tokenizer_ranks()))
    found = read_table(spark, data_dir, "documents").select("doc_id", found.alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined("found").alias("spans"), count("guess"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks those no label was learnt from."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_remainder("doc_id", 5) != 0)
    model = line_quality.fit(toxicity.labelled_sample(docs, labels, "quality", rows=line_quality.TRAINING_ROWS))
    scored = docs.select("doc_id", line_quality.quality("text", model).alias("score"))
    return scored.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def common_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages of fifty words or more with others, and where those stand."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark's words, and the tenth drawn by it."""
    return importance.importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats fifty bytes of an earlier one, and a digest of the rest."""
    cut = repeated_bytes.cut_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
