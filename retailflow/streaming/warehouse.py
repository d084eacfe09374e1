"""The change-feed warehouse job: dimensions, buyer status, orders and lines.

One ``foreachBatch`` handles a micro-batch of the row feed in a fixed order:
dimension changes first (so facts of the same batch see them), then the SKU
dimension (named from the brand, category and SPU states as they stand), then
orders (first-order flag against the buyer status table, province and user
attributes) and lines (SKU attributes).  Every table is written as the batch's
delta under ``batch=<id>`` and read merged per key (see
``retailflow.sinks.tables``); a batch only reads what earlier batches wrote or
its own, so a replay reproduces its first attempt exactly.  It reads dimensions
from their last fold on, and of stored orders, lines and buyers only the key
ranges that it touches.  Enriched orders and lines are republished as JSON for
the wide-table job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow import schemas
from retailflow.operators import cdc, dimensions, orders
from retailflow.sinks.tables import commit_batch, commit_keyed, fold_deltas, read_deltas, read_folded, read_keyed
from retailflow.streaming.batches import CHANGE_KEY, each_batch_once

SIMPLE_DIMENSIONS = {
    "base_province": ("name", "area_code", "iso_code"),
    "base_trademark": ("tm_name",),
    "base_category3": ("name", "category2_id"),
    "spu_info": ("spu_name",),
    "user_info": ("user_level", "birthday", "gender"),
}
SKU_COLUMNS = ("spu_id", "tm_id", "category3_id", "price", "sku_name", "create_time")
SKU_NAMES = ("tm_name", "category3_name", "spu_name")

ORDER_COLUMNS = schemas.ENRICHED_ORDER_COLUMNS
LINE_COLUMNS = schemas.ENRICHED_LINE_COLUMNS


class Warehouse:
    """Locations and readers of the tables the job maintains under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of=dimensions.DEFAULT_AS_OF,
                 apply_deletes: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.apply_deletes = apply_deletes

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- keyed state ------------------------------------------------------
    def dimension(self, table: str, before: int | None = None) -> DataFrame:
        """Current state of a dimension (largest change offset wins), or its state before a batch."""
        cols = SKU_COLUMNS + SKU_NAMES if table == "sku_info" else SIMPLE_DIMENSIONS[table]
        path, schema = self.path(f"dim/{table}"), dimension_schema(table)
        d = read_deltas(self.spark, path, schema) if before is None else read_folded(self.spark, path, schema, before)
        state = dimensions.current_state(d, "id", list(cols), self.apply_deletes, seq="_seq", op="_op")
        return state.select("id", *cols)

    def stored_orders(self) -> DataFrame:
        return _first_per_id(read_deltas(self.spark, self.path("dwd_order_info"), ORDER_DELTA_SCHEMA), ORDER_COLUMNS)

    def stored_lines(self) -> DataFrame:
        return _first_per_id(read_deltas(self.spark, self.path("dwd_order_detail"), LINE_DELTA_SCHEMA), LINE_COLUMNS)


def _first_per_id(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cols = list(cols)
    rest = [c for c in cols if c != "id"]
    w = F.min_by(F.struct(*rest, "received_at", "change_offset"), F.col("change_offset")).alias("w")
    return df.groupBy("id").agg(w).select("id", *[F.col(f"w.{c}").alias(c) for c in rest + ["received_at", "change_offset"]])


def dimension_schema(table: str) -> StructType:
    from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, TimestampType

    types = {
        "name": StringType(), "area_code": StringType(), "iso_code": StringType(), "tm_name": StringType(),
        "category2_id": LongType(), "spu_name": StringType(), "user_level": StringType(), "birthday": DateType(),
        "gender": StringType(), "spu_id": LongType(), "tm_id": LongType(), "category3_id": LongType(),
        "price": DecimalType(10, 0), "sku_name": StringType(), "create_time": TimestampType(),
        "category3_name": StringType(),
    }
    cols = SKU_COLUMNS + SKU_NAMES if table == "sku_info" else SIMPLE_DIMENSIONS[table]
    return StructType([StructField("id", LongType())] + [StructField(c, types[c]) for c in cols]
                      + [StructField("_seq", LongType()), StructField("_op", StringType())])


def _schema(spec: str) -> StructType:
    return schemas.columns_schema(spec)


ID_SCHEMA = _schema("id bigint")
STATUS_SCHEMA = _schema("user_id bigint, if_consumed string, first_order_id bigint")
ORDER_DELTA_SCHEMA = _schema(
    "id bigint, user_id bigint, province_id int, order_status string, final_total_amount decimal(16,2), "
    "benefit_reduce_amount decimal(16,2), original_total_amount decimal(16,2), feight_fee decimal(16,2), "
    "create_time timestamp, operate_time timestamp, expire_time timestamp, create_date date, create_hour string, "
    "if_first_order string, province_name string, province_area_code string, province_iso_code string, "
    "user_age_group string, user_gender string, received_at timestamp, change_offset bigint"
)
LINE_DELTA_SCHEMA = _schema(
    "id bigint, order_id bigint, sku_id bigint, sku_name string, order_price decimal(10,2), sku_num bigint, "
    "create_time timestamp, spu_id bigint, tm_id bigint, category3_id bigint, spu_name string, tm_name string, "
    "category3_name string, received_at timestamp, change_offset bigint"
)
TOPIC_SCHEMA = _schema("key string, value string, received_at timestamp")


def process_batch(wh: Warehouse, batch: DataFrame, batch_id: int, parts: set[str], tables: set[str]) -> None:
    """Apply one micro-batch of raw row-feed records to the dimensions ``tables`` and to the facts in ``parts``."""
    routed = cdc.route_row_changes(batch).persist()
    try:
        _apply_dimensions(wh, routed, batch_id, tables)
        if "orders" in parts:
            _apply_orders(wh, routed, batch_id)
        if "lines" in parts:
            _apply_lines(wh, routed, batch_id)
    finally:
        routed.unpersist()


def _quarantine(wh: Warehouse, typed: DataFrame, table: str, batch_id: int) -> None:
    commit_batch(typed.where(~F.col("ok")).select("change_offset", "received_at", "table_name", "data"),
                 wh.path(f"quarantine/{table}"), batch_id)


def _apply_dimensions(wh: Warehouse, routed: DataFrame, batch_id: int, tables: set[str]) -> None:
    for table, cols in SIMPLE_DIMENSIONS.items():
        if table not in tables:
            continue
        typed = cdc.decode_table_rows(routed, table)
        _quarantine(wh, typed, table, batch_id)
        delta = typed.where("ok").select("id", *cols, F.col("change_offset").alias("_seq"),
                                         F.col("change_type").alias("_op"))
        commit_batch(delta, wh.path(f"dim/{table}"), batch_id)
    if "sku_info" not in tables:
        return
    # SKUs are named from the brand, category and SPU states including this batch.
    typed = cdc.decode_table_rows(routed, "sku_info")
    _quarantine(wh, typed, "sku_info", batch_id)
    skus = typed.where("ok").select("id", *SKU_COLUMNS, F.col("change_offset").alias("_seq"),
                                    F.col("change_type").alias("_op"))
    tms = wh.dimension("base_trademark", batch_id + 1).select(F.col("id").cast("string").alias("tm_key"), "tm_name")
    named = dimensions.denormalize_sku(skus, wh.dimension("spu_info", batch_id + 1), tms,
                                       wh.dimension("base_category3", batch_id + 1))
    commit_batch(named.select("id", *SKU_COLUMNS, *SKU_NAMES, "_seq", "_op"), wh.path("dim/sku_info"), batch_id)


def _new_rows(wh: Warehouse, typed: DataFrame, table: str, cols, batch_id: int) -> DataFrame:
    """Decoded rows of ids not stored by an earlier batch, one per id."""
    rows = typed.where("ok")
    stored = read_keyed(wh.spark, wh.path(f"ids/{table}"), ID_SCHEMA, rows, "id", batch_id)
    return _first_per_id(rows.join(stored, "id", "left_anti"), cols)


def _apply_orders(wh: Warehouse, routed: DataFrame, batch_id: int) -> None:
    typed = cdc.decode_table_rows(routed, "order_info")
    _quarantine(wh, typed, "order_info", batch_id)
    base_cols = [c for c in cdc.TYPED_COLUMNS["order_info"] if c != "out_trade_no"]
    new = _new_rows(wh, typed, "order_info", base_cols, batch_id).persist()
    try:
        _store_orders(wh, new, batch_id)
        commit_keyed(new.select("id"), wh.path("ids/order_info"), "id", batch_id)
    finally:
        new.unpersist()


def _store_orders(wh: Warehouse, new: DataFrame, batch_id: int) -> None:
    # First-order flag: only users with no status row; the earliest of their
    # orders in this batch is the first.
    status = read_keyed(wh.spark, wh.path("user_status"), STATUS_SCHEMA, new, "user_id", batch_id)
    firsts = orders.first_order_ids(new.join(status, "user_id", "left_anti"))
    commit_keyed(firsts.select("user_id", F.lit("1").alias("if_consumed"), "first_order_id"),
                 wh.path("user_status"), "user_id", batch_id)
    flagged = new.join(firsts.select(F.col("first_order_id").alias("id"), F.lit("1").alias("_f")), "id", "left") \
        .withColumn("if_first_order", F.coalesce(F.col("_f"), F.lit("0"))).drop("_f")
    provinces = wh.dimension("base_province", batch_id + 1)
    users = wh.dimension("user_info", batch_id + 1)
    enriched = orders.enrich_user(orders.enrich_province(orders.order_time_parts(flagged), provinces), users, wh.as_of)
    out = enriched.select(*ORDER_COLUMNS, "received_at", "change_offset").persist()
    try:
        out.write.mode("overwrite").partitionBy("create_date").parquet(wh.path(f"dwd_order_info/batch={batch_id}"))
        _republish(out, "id", wh.path("topics/dwd_order_info"))
    finally:
        out.unpersist()


def _apply_lines(wh: Warehouse, routed: DataFrame, batch_id: int) -> None:
    typed = cdc.decode_table_rows(routed, "order_detail")
    _quarantine(wh, typed, "order_detail", batch_id)
    base_cols = cdc.TYPED_COLUMNS["order_detail"]
    new = _new_rows(wh, typed, "order_detail", base_cols, batch_id)
    enriched = orders.enrich_lines(new, wh.dimension("sku_info", batch_id + 1))
    out = enriched.select(*LINE_COLUMNS, "received_at", "change_offset").persist()
    try:
        commit_batch(out, wh.path("dwd_order_detail"), batch_id)
        _republish(out, "id", wh.path("topics/dwd_order_detail"))
        commit_keyed(out.select("id"), wh.path("ids/order_detail"), "id", batch_id)
    finally:
        out.unpersist()


def _republish(df: DataFrame, key: str, path: str) -> None:
    """Append rows as JSON messages (``key``, ``value``) for the next layer.

    Like a broker topic this is at-least-once: a replayed batch may publish
    again, and the consumer drops repeats by key.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "change_offset"]))
    df.select(F.col(key).cast("string").alias("key"), value.alias("value"), "received_at").write.mode("append").parquet(path)


def warehouse_stream(spark: SparkSession, records: DataFrame, root: str, checkpoint: str,
                     parts: Iterable[str] = ("orders", "lines"), available_now: bool = True,
                     as_of=dimensions.DEFAULT_AS_OF, apply_deletes: bool = False,
                     tables: Iterable[str] = (*SIMPLE_DIMENSIONS, "sku_info")):
    """Start the warehouse job over a stream of raw row-feed records.

    ``tables`` are the dimensions to keep: orders need provinces and users, lines need
    SKUs, and SKUs need brands, categories and product families.
    """
    wh = Warehouse(spark, root, as_of, apply_deletes)
    wanted, kept = set(parts), set(tables)

    def write(new: DataFrame, batch_id: int) -> None:
        for table in kept:  # also before a batch without records: later ones count on the fold
            fold_deltas(spark, wh.path(f"dim/{table}"), dimension_schema(table), batch_id, "id", "_seq")
        if not new.isEmpty():
            process_batch(wh, new, batch_id, wanted, kept)

    return each_batch_once(records, wh.root, checkpoint, CHANGE_KEY, write, available_now), wh


def decode_topic(messages: DataFrame, schema: StructType) -> DataFrame:
    """Messages of a republished topic back to typed rows (plus arrival time)."""
    return messages.select(F.from_json("value", schema).alias("m"), "received_at").select("m.*", "received_at")


ORDER_MESSAGE_SCHEMA = StructType([f for f in ORDER_DELTA_SCHEMA.fields if f.name not in ("received_at", "change_offset")])
LINE_MESSAGE_SCHEMA = StructType([f for f in LINE_DELTA_SCHEMA.fields if f.name not in ("received_at", "change_offset")])
