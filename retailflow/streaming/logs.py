"""Streaming app-log jobs: split and archive, and daily active devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.operators import events, logs
from retailflow.sinks.tables import commit_batch, read_back, read_deltas
from retailflow.streaming.batches import LOG_KEY, each_batch_once, finished
from retailflow.streaming.runner import start

DAY_STATE = "24 hours"
ARCHIVE = schemas.columns_schema("log_partition int, log_offset bigint, archive_date date, kind string, line string")
DAU = schemas.columns_schema("mid string, uid string, ar string, ch string, vc string, hr string, mi string, ts bigint, dt date")


def split_and_archive(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Archive every line under its arrival day and split starts from events.

    Each micro-batch fans out to four outputs (archive, start, event, quarantine),
    written under the batch id so a replay replaces its own earlier attempt.
    """
    def fan_out(new: DataFrame, batch_id: int) -> None:
        lines = logs.split_logs(new).persist()
        try:
            lines.write.mode("overwrite").partitionBy("archive_date").parquet(f"{out_path}/archive/batch={batch_id}")
            for kind, name in (("start", "start"), ("event", "event"), ("reject", "quarantine")):
                commit_batch(lines.where(F.col("kind") == kind).select("log_partition", "log_offset", "line"),
                             f"{out_path}/{name}", batch_id)
        finally:
            lines.unpersist()

    return each_batch_once(records, out_path, checkpoint, LOG_KEY, fan_out, available_now)


def read_archive(spark: SparkSession, out_path: str) -> DataFrame:
    """The archived lines of finished batches."""
    return finished(read_deltas(spark, f"{out_path}/archive", ARCHIVE), out_path).select(*ARCHIVE.names)


def dau_stream(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
               state_delay: str = DAY_STATE):
    """Keep the first start log per device and day.

    Valid start logs are deduplicated on ``(dt, mid)`` inside a 24-hour
    event-time watermark (which also removes redelivered copies); each micro-batch's survivors are written under the
    batch id (partitioned by day) and failing start lines go to quarantine.
    Readers merge on ``(dt, mid)`` keeping the earliest, see ``read_dau``.
    """
    parsed = logs.parse_start_logs(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where("valid").withColumn("_event_time", F.timestamp_millis("ts"))
            firsts = logs.first_daily_start(good)
            firsts.write.mode("overwrite").partitionBy("dt").parquet(f"{out_path}/dau_info/batch={batch_id}")
            commit_batch(batch.where(~F.col("valid")).select("log_partition", "log_offset", "value"),
                         f"{out_path}/quarantine", batch_id)
        finally:
            batch.unpersist()

    valid = parsed.where("valid").withColumn("_event_time", F.timestamp_millis("ts")).withWatermark(
        "_event_time", state_delay).dropDuplicatesWithinWatermark(["dt", "mid"]).drop("_event_time")
    invalid = parsed.where(~F.col("valid"))
    return start(valid.unionByName(invalid).writeStream.foreachBatch(write), checkpoint, available_now)


def read_dau(spark, out_path: str) -> DataFrame:
    """The daily active device table: the per-batch rows merged on ``(dt, mid)``."""
    rows = read_back(spark, f"{out_path}/dau_info/batch=*", DAU, f"{out_path}/dau_info")
    return logs.first_daily_start(rows.select(
        "dt", "mid", "ts", F.lit(0).alias("log_partition"), F.lit(0).alias("log_offset"), "uid", "ar", "ch", "vc",
    )).select(*schemas.DAU_COLUMNS)


EVENTS = schemas.columns_schema(
    "log_partition int, log_offset bigint, position int, mid string, uid string, ts bigint, page_id string, "
    "item_type string, item string, code string, value string, kind string, dt date, batch bigint")


def event_stream(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Flatten page views, displays, actions and errors into one table per kind, stored by day.

    Each table is the folder ``tables/kind=<kind>``; lines that do not decode stand in
    ``kind=quarantine``.  A replayed batch replaces its own files.
    """
    def write(new: DataFrame, batch_id: int) -> None:
        rows = events.flatten_events(new).withColumn("batch", F.lit(batch_id).cast("long"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("kind", "dt", "batch").parquet(f"{out_path}/tables"))

    return each_batch_once(records, out_path, checkpoint, LOG_KEY, write, available_now)


def read_events(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows of all event tables."""
    rows = finished(read_back(spark, f"{out_path}/tables", EVENTS), out_path)
    return rows.where(F.col("kind") != events.QUARANTINE).select(
        "log_partition", "log_offset", "kind", "position", "mid", "uid", "dt", "ts", "page_id", "item_type", "item", "code")
