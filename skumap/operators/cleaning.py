"""Cleaning and checking raw listing lines before tagging.

Every operator is narrow or a single aggregation: price parsing is a Column
expression, per-upload checks pre-aggregate listing lines map-side before
their shuffle, and duplicate removal is a hash aggregation on the line key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumap.functions.prices import parse_price
from skumap.functions.text import combined_text

LINE_KEY = ("upload_id", "line_no")

CLEAN_COLUMNS = ("upload_id", "line_no", "product_id", "product_name", "about_product", "actual_price", "combined_text")


def check_columns(df: DataFrame, required) -> DataFrame:
    """Fail early when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def clean_listings(df: DataFrame, keep: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """Replace the price by its parsed value, drop unpriced rows, add the text field.

    Zero and negative prices stay; repeated rows stay repeated. Names and
    descriptions are not trimmed or re-cased.
    """
    check_columns(df, ("product_name", "about_product", "actual_price"))
    cleaned = (
        df.withColumn("actual_price", parse_price("actual_price"))
        .where(F.col("actual_price").isNotNull())
        .withColumn("combined_text", combined_text("product_name", "about_product"))
    )
    return cleaned.select(*[c for c in keep if c in cleaned.columns])


def quarantine_unpriced(df: DataFrame) -> DataFrame:
    """Rows whose price is missing or does not parse, with the reason.

    Together with :func:`clean_listings` every input row is accounted for once.
    """
    return (
        df.where(parse_price("actual_price").isNull())
        .select(
            "upload_id",
            "line_no",
            "product_id",
            "actual_price",
            F.when(F.col("actual_price").isNull(), F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"),
        )
    )


def price_parse_audit(df: DataFrame) -> DataFrame:
    """Per upload: rows, priced, missing, unparseable and non-positive prices."""
    price = parse_price("actual_price")
    raw = F.col("actual_price")
    return df.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(price).alias("priced"),
        F.count_if(raw.isNull()).alias("missing"),
        F.count_if(raw.isNotNull() & price.isNull()).alias("unparseable"),
        F.count_if(price <= 0).alias("non_positive"),
    )


def dedupe_listings(df: DataFrame) -> DataFrame:
    """Drop lines delivered twice, which are identical in every column.

    Rows that differ in any column stay. The aggregation runs partially on the
    map side, so even a line delivered a great many times is collapsed before
    the shuffle.
    """
    return df.distinct()


def accepted_file(file_name) -> F.Column:
    """Whether the service accepts a file name: ends with ``.csv``, case-sensitive."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.coalesce(col.endswith(".csv"), F.lit(False))


def validate_uploads(uploads: DataFrame, listings: DataFrame) -> DataFrame:
    """Give each upload a status: rejected_type, empty, no_priced_rows or ok."""
    counts = listings.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(parse_price("actual_price")).alias("priced_rows"),
    )
    checked = (
        uploads.select("upload_id", "client_code", "file_name")
        .join(counts, "upload_id", "left")
        .select(
            "upload_id",
            "client_code",
            accepted_file("file_name").alias("accepted"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("priced_rows", F.lit(0)).cast("bigint").alias("priced_rows"),
        )
    )
    status = (
        F.when(~F.col("accepted"), F.lit("rejected_type"))
        .when(F.col("row_count") == 0, F.lit("empty"))
        .when(F.col("priced_rows") == 0, F.lit("no_priced_rows"))
        .otherwise(F.lit("ok"))
    )
    return checked.withColumn("status", status)


def lines_of_valid_uploads(uploads_status: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep only lines of uploads whose status is ``ok``: refused or empty
    uploads are not processed further."""
    ok = uploads_status.where(F.col("status") == "ok").select("upload_id")
    return listings.join(ok, "upload_id", "left_semi")
