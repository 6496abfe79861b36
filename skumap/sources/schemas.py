"""Declared schemas of the service's tables."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One line of an uploaded catalog file.
RAW_LISTINGS_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("about_product", StringType()),
        StructField("actual_price", StringType()),
        StructField("discounted_price", StringType()),
        StructField("brand", StringType()),
        StructField("seller_id", LongType()),
        StructField("listed_at", TimestampType()),
        StructField("ingested_at", TimestampType()),
    ]
)
