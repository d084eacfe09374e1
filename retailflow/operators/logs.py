"""App log operators: classify lines, parse start logs, first start per day.

A line whose ``start`` member is present and not null (even ``{}``) is a start
log; any other JSON object is an event; text that is not a JSON object is a
reject.  A valid start log also has a device id and a whole-number ``ts`` in
epoch milliseconds (quoted digits count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow import schemas
from retailflow.functions.parse import epoch_millis, may_hold, two_digit_hour, with_json

# Epoch milliseconds that map to years 0001..9999.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def line_time(text: Column) -> Column:
    """A line's epoch milliseconds; null unless they are a whole number within the years 1 to 9999."""
    ts = epoch_millis(text)
    return F.when(ts.between(_MIN_MS, _MAX_MS), ts)


def classify_lines(records: DataFrame, schema: StructType = schemas.LOG_LINE) -> DataFrame:
    """Add ``kind`` (``start``, ``event`` or ``reject``) and the parsed line ``_log``."""
    kind = (F.when(F.col("_log").isNull(), F.lit("reject"))
            .when(F.col("_log.start").isNotNull(), F.lit("start")).otherwise(F.lit("event")))
    return with_json(records, schema, "_log").withColumn("kind", kind)


def split_logs(records: DataFrame) -> DataFrame:
    """Per record: partition, offset, arrival day, kind and the line unchanged."""
    return classify_lines(records).select(
        "log_partition",
        "log_offset",
        F.to_date("received_at").alias("archive_date"),
        "kind",
        F.col("value").alias("line"),
    )


def parse_start_logs(records: DataFrame) -> DataFrame:
    """Start lines with their parse status.

    Columns: the record keys, ``valid`` and the flattened fields ``mid, uid,
    ar, ch, vc, ts, dt, hr, mi``.  Event lines and rejects are dropped.
    """
    starts = classify_lines(records.where(may_hold(F.col("value"), "start"))).where(F.col("kind") == "start")
    ts = line_time(F.col("_log.ts"))
    moment = F.timestamp_millis(F.col("ts"))
    return (
        starts.select(
            "log_partition",
            "log_offset",
            "received_at",
            "value",
            F.col("_log.common.mid").alias("mid"),
            F.col("_log.common.uid").alias("uid"),
            F.col("_log.common.ar").alias("ar"),
            F.col("_log.common.ch").alias("ch"),
            F.col("_log.common.vc").alias("vc"),
            ts.alias("ts"),
        )
        .withColumn("valid", F.col("mid").isNotNull() & F.col("ts").isNotNull())
        .withColumn("dt", F.to_date(moment))
        .withColumn("hr", two_digit_hour(moment))
        .withColumn("mi", F.lit("00"))
    )


def valid_start_logs(records: DataFrame) -> DataFrame:
    """Only the start logs that parse."""
    return parse_start_logs(records).where("valid")


def first_daily_start(starts: DataFrame) -> DataFrame:
    """The earliest start log per ``(dt, mid)``: smallest ``ts``, then smaller
    partition, then smaller offset.

    A grouped ``min`` over a struct aggregates partially before the shuffle, so
    a device that sends a large share of all lines costs one row per task.
    Redelivered copies are identical rows and so cannot change the minimum.
    """
    first = F.min(F.struct("ts", "log_partition", "log_offset", "uid", "ar", "ch", "vc")).alias("f")
    return (
        starts.groupBy("dt", "mid")
        .agg(first)
        .select(
            "mid",
            F.col("f.uid").alias("uid"),
            F.col("f.ar").alias("ar"),
            F.col("f.ch").alias("ch"),
            F.col("f.vc").alias("vc"),
            "dt",
            two_digit_hour(F.timestamp_millis(F.col("f.ts"))).alias("hr"),
            F.lit("00").alias("mi"),
            F.col("f.ts").alias("ts"),
        )
    )


def first_start_hour(starts: DataFrame) -> DataFrame:
    """``(dt, mid, hr)`` of each device's first start that day; only ``ts`` is
    carried through the shuffle."""
    return (
        starts.groupBy("dt", "mid")
        .agg(F.min("ts").alias("ts"))
        .select("dt", "mid", two_digit_hour(F.timestamp_millis(F.col("ts"))).alias("hr"))
    )
