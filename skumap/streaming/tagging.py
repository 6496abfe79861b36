"""Streaming rule tagging, per-upload coverage counts, head scoring and catalog merges.

Catalog files arrive as CSV, one per upload, and are taken whole. Where single lines
arrive instead, re-delivered lines are identical copies sharing (upload_id, line_no), and a
copy may come arbitrarily late, so de-duplication keeps the keys it has seen
in the state store with no watermark; the state is one small key per line,
spread over the shuffle partitions of the stateful operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skumap.operators import catalog, models
from skumap.operators.cleaning import LINE_KEY, clean_listings
from skumap.operators.rules import rule_output, tag_by_rules
from skumap.plans.model_jobs import SCORE_COLUMNS
from skumap.sources.csv_io import stream_csv
from skumap.sources.run_store import read_runs, store_runs
from skumap.sources.schemas import RAW_LISTINGS_SCHEMA


def listing_lines(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of listing lines from Parquet files arriving in ``source_dir``.

    A batch takes all files that wait, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(RAW_LISTINGS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_rule_tagging(lines: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Rule-tag each new line once and append it to a Parquet table.

    Lines are de-duplicated on (upload_id, line_no) before tagging, so a line
    delivered again is dropped however late it comes.
    """
    tagged = rule_output(tag_by_rules(lines.dropDuplicates(list(LINE_KEY))))
    writer = tagged.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
    return _start(writer, checkpoint_dir, available_now)


def read_rule_tagging(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed rows of a rule-tagging sink."""
    return spark.read.parquet(sink_dir)


def start_upload_coverage(lines: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running count of distinct lines per upload and client A rule path.

    Each micro-batch emits the counts it changed (update mode); they are
    appended with the batch id. Counts only grow, so the current table is the
    greatest count per key, and a replayed batch writes the same values again.
    """
    counts = (
        tag_by_rules(lines.dropDuplicates(list(LINE_KEY)))
        .groupBy("upload_id", "rule_based_clienta_category")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink_dir)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint_dir, available_now)


def read_upload_coverage(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current counts from an upload-coverage sink."""
    return (
        spark.read.parquet(sink_dir)
        .groupBy("upload_id", "rule_based_clienta_category")
        .agg(F.max("product_count").alias("product_count"))
    )


def catalog_files(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the listing lines of catalog files arriving under ``source_dir``, one CSV file per upload."""
    return stream_csv(spark, source_dir, RAW_LISTINGS_SCHEMA, files_per_batch)


def start_catalog_merge(files: DataFrame, catalog_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving catalog files into the standing catalog at ``catalog_dir``.

    A batch that is repeated after a stop merges again, which changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        catalog.add_to_store(batch, catalog_dir)
        batch.unpersist()

    return _start(files.writeStream.foreachBatch(merge), checkpoint_dir, available_now)


def start_arrival_scoring(files: DataFrame, heads: dict[str, models.FittedHead], sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Score the priced lines of each arriving catalog file and store them under run_id = upload_id.

    A file comes whole in one batch, so its repeated lines are dropped there and no state
    has to remember them. Storing replaces exactly the runs of the batch: a repeated
    batch, or a file that arrives again however late, leaves each line stored once.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        lines = clean_listings(batch.dropDuplicates(list(LINE_KEY)))
        scored = models.predict(lines, models.require_heads(heads)).select(*SCORE_COLUMNS)
        store_runs(scored.withColumnRenamed("upload_id", "run_id"), sink_dir)

    return _start(files.writeStream.foreachBatch(store), checkpoint_dir, available_now)


SCORED_RUN_SCHEMA = (
    "line_no int, product_name string, actual_price double, predicted_clienta_category string, "
    "predicted_clientb_department string, predicted_clientb_price_tier string, run_id bigint"
)


def read_arrival_scoring(spark: SparkSession, sink_dir: str, run_ids=None) -> DataFrame:
    """Stored scored rows, all runs or only ``run_ids`` (a partition-pruned read)."""
    columns = [c for c in SCORE_COLUMNS if c != "upload_id"]
    return read_runs(spark, sink_dir, columns, run_ids, schema=SCORED_RUN_SCHEMA)
