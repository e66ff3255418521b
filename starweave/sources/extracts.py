"""Declared schemas and readers of the four operational sources.

The loads read full periodic extracts of the product, state and region
tables and the sales order lines as they land.  Every reader passes the
declared schema, so no file is sampled for inference and a column that
changes type fails the read instead of silently changing the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("item_group", T.StringType()),
        T.StructField("kit_type", T.StringType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("demographic", T.StringType()),
        T.StructField("retail_price", T.DecimalType(18, 2)),
    ]
)

STATE_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("state_id", T.IntegerType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
    ]
)

REGION_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_name", T.StringType()),
    ]
)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_state_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("discount_amount", T.DecimalType(18, 2)),
        T.StructField("promotion_code", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SOURCE_SCHEMAS = {
    "product_extract": PRODUCT_EXTRACT_SCHEMA,
    "state_extract": STATE_EXTRACT_SCHEMA,
    "region_extract": REGION_EXTRACT_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The four source tables a warehouse load reads, as lazy DataFrames."""

    product_extract: DataFrame
    state_extract: DataFrame
    region_extract: DataFrame
    order_lines: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        return cls(
            product_extract=read_source(spark, folder, "product_extract"),
            state_extract=read_source(spark, folder, "state_extract"),
            region_extract=read_source(spark, folder, "region_extract"),
            order_lines=read_source(spark, folder, "order_lines"),
        )
