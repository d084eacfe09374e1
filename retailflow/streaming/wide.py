"""The streaming wide-table job and the brand revenue job that reads it.

Enriched headers and lines arrive as republished messages.  Each side drops
repeated ids inside a watermark, then an interval join pairs a line with its
header when their arrival times differ by less than the tolerance (20 s, or
600 s for the buffered variant, where either side waits for the other).  Each
micro-batch continues the allocation of its orders from their stored lines: only
the days that the batch touches are read.  Facts are stored by day and batch, so a
replay replaces its own rows, and are republished as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from retailflow import schemas
from retailflow.operators import orders, reports
from retailflow.sinks.tables import commit_batch, read_back
from retailflow.streaming.runner import start
from retailflow.streaming.warehouse import LINE_MESSAGE_SCHEMA, ORDER_MESSAGE_SCHEMA, TOPIC_SCHEMA, decode_topic

STATE_TTL_SECONDS = 600
JOIN_TOLERANCE_SECONDS = 20

WIDE_SCHEMA = schemas.columns_schema(
    "order_detail_id bigint, order_id bigint, order_status string, create_time timestamp, user_id bigint, "
    "sku_id bigint, sku_price decimal(10,2), sku_num bigint, sku_name string, benefit_reduce_amount decimal(16,2), "
    "feight_fee decimal(16,2), original_total_amount decimal(16,2), final_total_amount decimal(16,2), "
    "final_detail_amount decimal(16,2), if_first_order string, province_name string, province_area_code string, "
    "user_age_group string, user_gender string, dt date, spu_id bigint, tm_id bigint, category3_id bigint, "
    "spu_name string, tm_name string, category3_name string"
)
FACT_SCHEMA = StructType([*WIDE_SCHEMA.fields, StructField("received_at", TimestampType()),
                          StructField("batch", LongType())])
BRAND_SCHEMA = schemas.columns_schema(
    "stat_time timestamp, trademark_id bigint, trademark_name string, amount decimal(38,2)")
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value


def topic_stream(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a republished topic as a stream; its folder is made first, as nothing may have been sent yet."""
    spark.createDataFrame([], TOPIC_SCHEMA).write.mode("append").parquet(path)
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(path)


def stored_facts(spark: SparkSession, out_path: str, days: list | None = None) -> DataFrame:
    """The fact table with the batch of each row, all of it or some days; empty before the first write."""
    root = f"{out_path}/order_wide"
    chosen = "*" if days is None else "{" + ",".join(NO_DAY if d is None else str(d) for d in days) + "}"
    return read_back(spark, f"{root}/dt={chosen}", FACT_SCHEMA, root)


def allocate_new_lines(pairs: DataFrame, earlier: DataFrame, batch_id: int) -> DataFrame:
    """Allocate the amount paid over the lines of a micro-batch, after the lines of earlier batches.

    ``earlier`` holds stored facts; those of this batch or a later one are a replay's own
    and are ignored.  A line's share depends on the lines before it only, so the stored
    shares stay as they are.  Repeated and already stored lines are dropped.
    """
    key = ["order_id", "order_detail_id"]
    before = (earlier.where(F.col("batch") < batch_id)
              .select(*key, "sku_price", "sku_num", "original_total_amount", "final_total_amount", "batch")
              .join(pairs.select("order_id").distinct(), "order_id", "left_semi"))
    new = pairs.dropDuplicates(key).join(before.select(*key), key, "left_anti")
    lines = new.withColumn("batch", F.lit(batch_id).cast("long")).unionByName(before, allowMissingColumns=True)
    return orders.allocate_payment(lines, line_key=["batch", "order_detail_id"]).where(F.col("batch") == batch_id)


def paired_lines(spark: SparkSession, topics: str, tolerance_seconds: int = JOIN_TOLERANCE_SECONDS,
                 state_seconds: int = STATE_TTL_SECONDS) -> DataFrame:
    """Stream of (header, line) pairs whose arrivals differ by less than the tolerance."""
    delay = f"{state_seconds} seconds"
    h = decode_topic(topic_stream(spark, f"{topics}/dwd_order_info"), ORDER_MESSAGE_SCHEMA)
    h = h.withColumnRenamed("received_at", "h_time").withWatermark("h_time", delay).dropDuplicatesWithinWatermark(["id"])
    li = decode_topic(topic_stream(spark, f"{topics}/dwd_order_detail"), LINE_MESSAGE_SCHEMA)
    li = li.withColumnRenamed("received_at", "l_time").withWatermark("l_time", delay).dropDuplicatesWithinWatermark(["id"])
    hh = h.select(
        F.col("id").alias("h_id"), "order_status", F.col("create_time").alias("h_create_time"), "user_id",
        "benefit_reduce_amount", "feight_fee", "original_total_amount", "final_total_amount", "if_first_order",
        "province_name", "province_area_code", "user_age_group", "user_gender", F.col("create_date").alias("dt"),
        "h_time",
    )
    ll = li.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", F.col("order_price").alias("sku_price"),
        "sku_num", "sku_name", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name", "l_time",
    )
    tol = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    cond = (ll["order_id"] == hh["h_id"]) & (ll["l_time"] > hh["h_time"] - tol) & (ll["l_time"] < hh["h_time"] + tol)
    joined = ll.join(hh, cond, "inner")
    return joined.select(
        *[F.col("h_create_time").alias(c) if c == "create_time" else F.col(c)
          for c in schemas.ORDER_WIDE_COLUMNS if c != "final_detail_amount"],
        F.col("l_time").alias("received_at"),
    )


def wide_stream(spark: SparkSession, topics: str, out_path: str, checkpoint: str,
                tolerance_seconds: int = JOIN_TOLERANCE_SECONDS, available_now: bool = True):
    """Start the wide-table job: pair, allocate, append facts, republish."""

    def write(pairs: DataFrame, batch_id: int) -> None:
        pairs.persist()
        try:
            days = [r["dt"] for r in pairs.select("dt").distinct().collect()]
            if not days:
                return
            earlier = stored_facts(pairs.sparkSession, out_path, days)
            facts = allocate_new_lines(pairs, earlier, batch_id).select(*FACT_SCHEMA.names).persist()
            (facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("dt", "batch").parquet(f"{out_path}/order_wide"))
            value = F.to_json(F.struct(*schemas.ORDER_WIDE_COLUMNS))
            facts.select(F.col("order_detail_id").cast("string").alias("key"), value.alias("value"),
                         "received_at").write.mode("append").parquet(f"{out_path}/topics/dws_order_wide")
            facts.unpersist()
        finally:
            pairs.unpersist()

    pairs = paired_lines(spark, topics, tolerance_seconds)
    return start(pairs.writeStream.foreachBatch(write), checkpoint, available_now)


def read_wide(spark: SparkSession, out_path: str) -> DataFrame:
    """The wide fact table, one row per order line."""
    return stored_facts(spark, out_path).select(*schemas.ORDER_WIDE_COLUMNS)


def brand_stat_stream(spark: SparkSession, topics: str, out_path: str, checkpoint: str,
                      window_seconds: int = 5, available_now: bool = True):
    """Sum allocated amounts per brand in windows of order time, per batch.

    Each micro-batch's increments are written under its batch id together
    with the query's progress (replays overwrite), and readers sum the
    increments of a window, so every window is counted exactly once.
    """
    msgs = topic_stream(spark, f"{topics}/dws_order_wide")
    wide = decode_topic(msgs, WIDE_SCHEMA).withWatermark("received_at", f"{STATE_TTL_SECONDS} seconds") \
        .dropDuplicatesWithinWatermark(["order_detail_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        inc = reports.brand_revenue_series(batch, window_seconds)
        commit_batch(inc, f"{out_path}/brand_stat", batch_id)

    return start(wide.writeStream.foreachBatch(write), checkpoint, available_now)


def read_brand_stat(spark: SparkSession, out_path: str) -> DataFrame:
    """The brand series: increments of all batches summed per window and brand."""
    rows = read_back(spark, f"{out_path}/brand_stat/batch=*", BRAND_SCHEMA, f"{out_path}/brand_stat")
    return rows.groupBy("stat_time", "trademark_id", "trademark_name").agg(
        F.sum("amount").cast(reports.AMOUNT).alias("amount"))
