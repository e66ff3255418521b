from pyspark.sql import functions as F

from starweave.functions import field_digest, flag_text, money_text, utf16_md5
from starweave.plans.flags import flags_digest
from starweave.plans.products import product_digest
from starweave.plans.states import state_digest

VECTORS = {
    "|SKU-000000|cold widget|ECONOMY|Brand#13|Kit|24||900.00": "a88b979f83b49e52a2345e7df1d0e62f",
    "|S00|NATION_0|TZ0|0|AFRICA": "af25933cd0924604762aa6e184b52b55",
    "|<NULL>|0|0": "dc9c7f551ed8ad1e29c5637bbec2fb54",
    "|PROMO10|1|1": "dc2fd623fe2929d955bf01a7e06936c4",
    "|Añó|€": "f42c73725fc5a61b24b6cec03ab648c7",
}


def test_text_vectors(spark):
    df = spark.createDataFrame([(k,) for k in VECTORS], "s string")
    got = {r.s: r.h for r in df.select("s", utf16_md5(F.col("s")).alias("h")).collect()}
    assert got == VECTORS


def test_product_digest_writes_null_as_empty(spark):
    row = spark.sql(
        "select 'SKU-000000' product_sku, 'cold widget' product_name, 'ECONOMY' product_category, "
        "'Brand#13' item_group, 'Kit' kit_type, 24 channels, cast(null as string) demographic, "
        "cast(900 as decimal(18,2)) retail_price"
    )
    assert row.select(product_digest()).first()[0] == "a88b979f83b49e52a2345e7df1d0e62f"
    empty = row.withColumn("demographic", F.lit(""))
    assert empty.select(product_digest()).first()[0] == "a88b979f83b49e52a2345e7df1d0e62f"


def test_state_and_flags_digests(spark):
    state = spark.sql(
        "select 'S00' state_code, 'NATION_0' state_name, 'TZ0' time_zone, 0 region_id, 'AFRICA' region_name"
    )
    assert state.select(state_digest()).first()[0] == "af25933cd0924604762aa6e184b52b55"
    flag = spark.sql("select cast(null as string) promotion_code, false has_discount, false is_promo")
    assert flag.select(flags_digest()).first()[0] == "dc9c7f551ed8ad1e29c5637bbec2fb54"
    flag = spark.sql("select 'PROMO10' promotion_code, true has_discount, true is_promo")
    assert flag.select(flags_digest()).first()[0] == "dc2fd623fe2929d955bf01a7e06936c4"


def test_digest_sees_case_spaces_and_null_token(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), (None,), ("",)], "s string")
    digests = df.select(field_digest([F.col("s")]).alias("d")).collect()
    assert len({r.d for r in digests[:3]}) == 3
    assert digests[3].d == digests[4].d
    tokened = df.select(field_digest([F.col("s")], null_token="<NULL>").alias("d")).collect()
    assert tokened[3].d != tokened[4].d


def test_text_forms(spark):
    df = spark.sql("select cast(-5.1 as decimal(18,2)) m, true t, false f")
    row = df.select(money_text(F.col("m")), flag_text(F.col("t")), flag_text(F.col("f"))).first()
    assert tuple(row) == ("-5.10", "1", "0")


def test_with_row_hash_writes_each_type_as_text(spark):
    from starweave.operators import with_row_hash

    df = spark.sql(
        "select 1 as id, 'PROMO10' promotion_code, true has_discount, true is_promo, "
        "cast(null as string) other"
    )
    assert with_row_hash(df, ["promotion_code", "has_discount", "is_promo"]).first().hash_diff == (
        "dc2fd623fe2929d955bf01a7e06936c4"
    )
    nulls = with_row_hash(df.withColumn("promotion_code", F.lit(None).cast("string")),
                          ["promotion_code", "is_promo", "is_promo"], null_token="<NULL>")
    assert nulls.first().hash_diff != with_row_hash(df, ["promotion_code", "is_promo", "is_promo"]).first().hash_diff
