"""Small helpers shared by the tests."""

import collections
import datetime as dt

from pyspark.sql import types as T


def bag(df):
    """Rows of a DataFrame as a multiset of tuples."""
    return collections.Counter(tuple(r) for r in df.collect())


def ts(text):
    return dt.datetime.fromisoformat(text)


LINE_SCHEMA = T.StructType(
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
