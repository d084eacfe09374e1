"""Declared schemas: feed envelopes, entities as carried in the feeds, outputs.

Nothing is inferred.  Feed payloads are read as text first (a JSON number and
quoted digits both arrive as text) and coerced afterwards, so one malformed
member never voids a whole record.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    IntegerType,
    VariantType,
)

# Raw broker records.
APP_LOG = StructType([
    StructField("log_offset", LongType()),
    StructField("log_partition", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])

CHANGE_RECORD = StructType([
    StructField("change_offset", LongType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])

# App log line: only the members the warehouse reads; all as text.
LOG_LINE = StructType([
    StructField("common", StructType([
        StructField("mid", StringType()),
        StructField("uid", StringType()),
        StructField("ar", StringType()),
        StructField("ch", StringType()),
        StructField("vc", StringType()),
    ])),
    StructField("start", StringType()),
    StructField("ts", StringType()),
])

# One-row-per-message change envelope; members whose JSON type matters are variants.
ROW_ENVELOPE = StructType([
    StructField("table", VariantType()),
    StructField("type", VariantType()),
    StructField("ts", StringType()),
    StructField("data", VariantType()),
])

# What both kinds of change envelope must have.
ENVELOPE_NAMES = StructType([StructField("table", VariantType()), StructField("type", VariantType())])

# Batched change envelope: data is an array of row objects kept as JSON text.
BATCH_ENVELOPE = StructType([
    StructField("table", VariantType()),
    StructField("type", VariantType()),
    StructField("ts", StringType()),
    StructField("data", ArrayType(StringType())),
])


def text_struct(*names: str) -> StructType:
    """A struct of text members, used to read a change row before coercion."""
    return StructType([StructField(n, StringType()) for n in names])


# Members of each source table as carried in a change row.
ORDER_INFO_COLUMNS = (
    "id", "consignee", "consignee_tel", "final_total_amount", "order_status", "user_id",
    "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time",
    "operate_time", "expire_time", "tracking_no", "parent_order_id", "img_url", "province_id",
    "benefit_reduce_amount", "original_total_amount", "feight_fee",
)
ORDER_DETAIL_COLUMNS = (
    "id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "create_time",
    "source_type", "source_id",
)
USER_INFO_COLUMNS = ("id", "user_level", "birthday", "gender")
SKU_INFO_COLUMNS = ("id", "spu_id", "price", "sku_name", "tm_id", "category3_id", "create_time")
SPU_INFO_COLUMNS = ("id", "spu_name", "category3_id", "tm_id")
TRADEMARK_COLUMNS = ("tm_id", "tm_name")
CATEGORY3_COLUMNS = ("id", "name", "category2_id")
PROVINCE_COLUMNS = ("id", "name", "region_id", "area_code", "iso_code")

DIMENSION_TABLES = (
    "base_province", "user_info", "sku_info", "base_trademark", "base_category3", "spu_info",
)
ORDER_TABLES = ("order_info", "order_detail")

# Column order of the order-by-line wide table.
ORDER_WIDE_COLUMNS = (
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
    "sku_price", "sku_num", "sku_name", "benefit_reduce_amount", "feight_fee",
    "original_total_amount", "final_total_amount", "final_detail_amount", "if_first_order",
    "province_name", "province_area_code", "user_age_group", "user_gender", "dt", "spu_id",
    "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
)

ENRICHED_ORDER_COLUMNS = (
    "id", "user_id", "province_id", "order_status", "final_total_amount",
    "benefit_reduce_amount", "original_total_amount", "feight_fee", "create_time",
    "operate_time", "expire_time", "create_date", "create_hour", "if_first_order",
    "province_name", "province_area_code", "province_iso_code", "user_age_group", "user_gender",
)

ENRICHED_LINE_COLUMNS = (
    "id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time", "spu_id",
    "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
)

DAU_COLUMNS = ("mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts")


def columns_schema(spec: str) -> StructType:
    """A struct from ``"name type, ..."`` with simple SQL type names, usable
    before a session exists."""
    import re

    from pyspark.sql.types import BooleanType, DateType, DecimalType, DoubleType

    simple = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "timestamp": TimestampType(),
              "date": DateType(), "boolean": BooleanType(), "double": DoubleType()}
    fields = []
    for part in re.split(r",(?![^()]*\))", spec):
        if not part.strip():
            continue
        name, typ = part.split(None, 1)
        typ = typ.strip()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", typ)
        fields.append(StructField(name, DecimalType(int(m.group(1)), int(m.group(2))) if m else simple[typ]))
    return StructType(fields)
