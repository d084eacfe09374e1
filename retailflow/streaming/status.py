"""Streaming job: orders and revenue per day and order status, corrected as orders change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions.parse import decimal_text, once, text_time
from retailflow.operators.replica import table_changes
from retailflow.sinks.tables import commit_batch, read_back, read_deltas
from retailflow.streaming.runner import start

ORDERS_IN_RANGE = 1_000_000
VERSION = ("commit_ts", "change_offset", "deleted", "dt", "order_status", "amount")  # compared from left to right
ORDERS = schemas.columns_schema(
    "row_id bigint, commit_ts bigint, change_offset bigint, deleted boolean, dt date, order_status string, "
    "amount decimal(16,2), ids bigint")
TOTALS = schemas.columns_schema("dt date, order_status string, orders bigint, amount decimal(38,2)")


def order_versions(changes: DataFrame) -> DataFrame:
    """Changes of orders with what the totals need of them, and ``ids``, the range of the order's id."""
    orders = once(changes.where("table_name = 'order_info'"), F.from_json(
        "data", schemas.text_struct("create_time", "order_status", "final_total_amount")), "_row")
    return orders.select(
        "row_id", "commit_ts", "change_offset", "deleted", F.to_date(text_time(F.col("_row.create_time"))).alias("dt"),
        F.col("_row.order_status").alias("order_status"), decimal_text(F.col("_row.final_total_amount")).alias("amount"),
        F.floor(F.col("row_id") / ORDERS_IN_RANGE).cast("bigint").alias("ids"))


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose version changes, with ``old`` (null for new orders) and ``new``; the latest commit wins."""
    tagged = before.withColumn("is_old", F.lit(True)).unionByName(after.withColumn("is_old", F.lit(False)))
    version = F.struct(*VERSION)
    latest = tagged.groupBy("row_id", "ids").agg(
        F.max(version).alias("new"), F.max(F.when(F.col("is_old"), version)).alias("old"), F.max(~F.col("is_old")).alias("touched"))
    return latest.where("touched and (old is null or old <> new)").drop("touched")


def moved_totals(changed: DataFrame) -> DataFrame:
    """What to add to each day's and status's totals: new versions count, those they replace are taken off."""
    def counted(version: str, sign: int) -> Column:
        row = F.col(version)
        return F.when(row.isNotNull() & ~row["deleted"], F.struct(
            F.lit(sign).alias("sign"), row["dt"].alias("dt"), row["order_status"].alias("order_status"), row["amount"].alias("amount")))

    moves = changed.select(F.explode(F.array_compact(F.array(counted("new", 1), counted("old", -1)))).alias("m"))
    return moves.groupBy("m.dt", "m.order_status").agg(
        F.sum("m.sign").alias("orders"), F.sum(F.col("m.amount") * F.col("m.sign")).cast("decimal(38,2)").alias("amount"))


def status_stream(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Keep the totals per day and order status from the row feed.

    Each micro-batch looks up the stored versions of its orders, in the id ranges it
    touches only, and commits what changes under its batch id: new versions, corrections
    to the totals and quarantined records.  It reads only what earlier batches committed,
    so a batch that is replayed after a stop writes the same rows over its first attempt.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes, rejects = table_changes(batch)
        commit_batch(rejects, f"{out_path}/quarantine", batch_id)
        after = order_versions(changes).persist()
        try:
            ranges = [r["ids"] for r in after.select("ids").distinct().collect()]
            before = read_deltas(spark, f"{out_path}/orders", ORDERS, before=batch_id).drop("batch")
            changed = corrections(before.where(F.col("ids").isin(ranges)), after).persist()
            try:
                changed.select("row_id", "new.*", "ids").write.mode("overwrite").partitionBy("ids").parquet(
                    f"{out_path}/orders/batch={batch_id}")
                commit_batch(moved_totals(changed), f"{out_path}/totals", batch_id)
            finally:
                changed.unpersist()
        finally:
            after.unpersist()

    return start(records.writeStream.foreachBatch(apply), checkpoint, available_now)


def read_status_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Orders and amount per day and status that have an order now."""
    moves = read_back(spark, f"{out_path}/totals/batch=*", TOTALS, f"{out_path}/totals")
    return moves.groupBy("dt", "order_status").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")).where("orders > 0")
