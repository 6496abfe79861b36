"""Named input tables of a data folder and the shared output folder of a job.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Job outputs go to the shared folder the cluster names in
``spark.checkpoint.dir`` (or the checkpoint directory set on the
SparkContext, else the session's warehouse folder); every run writes into a fresh sub-folder, so no job ever
deletes or overwrites what an earlier run left behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# While a table is written: shuffle files go once it is stored, as later stages read the table
# and not its plan, and Python functions get rows in batches that stay small with long texts too.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

PROJECT_TABLES = ("uploads", "raw_listings", "labelled_listings", "tagged_exports", "tag_rules")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a named table of a data folder; a missing table raises."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the warehouse folder."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # No checkpoint folder configured: fall back to the session's table
        # warehouse, the other location a cluster configures for shared data.
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_skumap_work"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/skumap/{job}/{uuid.uuid4().hex}"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the files and folders directly under ``path``; none when it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold some settings of a session for a while, then put back what was there."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return the stored table.

    Reading the stored rows back cuts the lineage: later stages scan the
    written files instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Tables that a job stores between its steps, dropped once no later step reads them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(self._spark, name)
        with session_settings(self._spark, {"spark.sql.parquet.compression.codec": "zstd"}):  # less disk than the default takes
            table = write_table(df, path)
        self._made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`store` returned; others are an error."""
        for table in tables:
            at = next((i for i, (made, _) in enumerate(self._made) if made is table), None)
            if at is None:
                raise ValueError("not a table of this job")
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(at)[1])
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a managed catalog table from ``df`` and return it."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)
