"""Event logs: page views, displays, actions and errors as rows, visits, and the way to an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from retailflow.functions.parse import whole_number
from retailflow.operators.logs import classify_lines, line_time
from retailflow.schemas import text_struct

EVENT_LINE = StructType([
    StructField("common", text_struct("mid", "uid")),
    StructField("start", StringType()),
    StructField("ts", StringType()),
    StructField("page", text_struct("page_id", "item", "item_type")),
    StructField("displays", ArrayType(VariantType())),
    StructField("actions", ArrayType(VariantType())),
    StructField("err", text_struct("error_code")),
])
ELEMENT = "struct<item_type:string,item:string,code:string,ts:string>"
CODES = {"display": "display_type", "action": "action_id"}
QUARANTINE = "quarantine"
SOLD = ("1002", "1004", "1005", "1006")  # paid, complete, refunding, refunded


def read_lines(records: DataFrame) -> DataFrame:
    """Log lines parsed for their events: ``line`` (start, event or reject), ``mid``, ``uid``, ``ts``, ``valid``, ``_log``.

    A valid line is a JSON object with a device and whole epoch milliseconds.
    """
    lines = classify_lines(records, EVENT_LINE).withColumnRenamed("kind", "line").withColumns({
        "mid": F.col("_log.common.mid"), "uid": F.col("_log.common.uid"), "ts": line_time(F.col("_log.ts"))})
    return lines.withColumn("valid", F.col("mid").isNotNull() & F.col("ts").isNotNull())


def _found(kind: str, position: Column, item_type: Column, item: Column, code: Column, ts: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), position.cast("int").alias("position"), item_type.alias("item_type"),
                    item.alias("item"), code.cast("string").alias("code"), ts.cast("string").alias("ts"))


def _elements(kind: str, name: str) -> Column:
    """The objects of an array of the line, each with its place in it."""

    def row(element: Column, place: Column) -> Column:
        def text(member: str) -> Column:
            return F.try_variant_get(element, f"$.{member}", "string")

        return F.when(F.try_variant_get(element, "$", "map<string,variant>").isNotNull(), _found(
            kind, place, text("item_type"), text("item"), text(CODES[kind]), text("ts") if kind == "action" else F.lit(None)))

    return F.coalesce(F.array_compact(F.transform(F.col(f"_log.{name}"), row)), F.array())


def flatten_events(records: DataFrame) -> DataFrame:
    """One row per page view, display, action and error, and one per line to quarantine.

    ``kind`` tells them apart; quarantined lines keep their text in ``value``.  ``position``
    is the place in the line's array.  An action has its own time if that reads, else the
    line's.  Start lines give errors only.
    """
    none, zero = F.lit(None), F.lit(0)
    page, event = F.col("_log.page"), F.col("line") == "event"

    def some(when: Column, rows: Column) -> Column:
        return F.when(when, rows).otherwise(F.array())

    found = F.concat(
        some(event & page.isNotNull(), F.array(_found("page", zero, page["item_type"], page["item"], none, none))),
        some(event, _elements("display", "displays")), some(event, _elements("action", "actions")),
        some(F.col("_log.err").isNotNull(), F.array(_found("error", zero, none, none, F.col("_log.err.error_code"), none))))
    rejected = F.array(_found(QUARANTINE, zero, none, none, none, none))
    rows = read_lines(records).select(
        "log_partition", "log_offset", "mid", "uid", F.col("ts").alias("line_ts"), page["page_id"].alias("page_id"),
        F.when(~F.col("valid"), F.col("value")).alias("value"),
        F.explode(F.when(F.col("valid"), found).otherwise(rejected)).alias("e"))
    ts = F.coalesce(line_time(F.col("e.ts")), F.col("line_ts"))
    return rows.select("log_partition", "log_offset", "e.kind", "e.position", "mid", "uid",
                       F.to_date(F.timestamp_millis(ts)).alias("dt"), ts.alias("ts"), "page_id", "e.item_type", "e.item",
                       "e.code", "value")


def purchase_funnel(lines: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day, how many users visited, viewed goods, filled a cart, ordered and paid.

    ``lines`` has ``dt`` and ``uid`` of valid lines, ``events`` is ``flatten_events`` and
    ``orders`` has ``user_id``, ``create_time`` and ``order_status``.  Every source becomes
    flags per user and day, which are reduced together once; each stage counts only users
    of the stage before it.
    """
    stages = ("visitors", "viewers", "carters", "buyers", "payers")

    def flags(rows: DataFrame, day: Column, user: Column, **reached: Column) -> DataFrame:
        return rows.select(day.alias("dt"), user.alias("user"),
                           *[F.coalesce(reached.get(s, F.lit(False)), F.lit(False)).alias(s) for s in stages])

    uid = whole_number(F.col("uid"))
    steps = (
        flags(lines, F.col("dt"), uid, visitors=F.lit(True))
        .unionByName(flags(events.where("kind in ('page', 'action')"), F.col("dt"), uid,
                           viewers=(F.col("kind") == "page") & (F.col("page_id") == "good_detail"),
                           carters=(F.col("kind") == "action") & (F.col("code") == "cart_add")))
        .unionByName(flags(orders, F.to_date("create_time"), F.col("user_id"), buyers=F.lit(True),
                           payers=F.col("order_status").isin(*SOLD))))
    users = steps.where("user is not null and dt is not null").groupBy("dt", "user").agg(
        *[F.max(s).alias(s) for s in stages])
    reached, counts = F.lit(True), []
    for stage in stages:
        reached = reached & F.col(stage)
        counts.append(F.count_if(reached).alias(stage))
    return users.groupBy("dt").agg(*counts).where("visitors > 0")


def visit_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each device's visits: lines that follow each other by less than the gap.

    Lines equal in text count once.  Visits are first cut within each hour, then joined
    across hours, so that a device with very many lines is spread over tasks.
    """
    gap = gap_minutes * 60_000
    page = F.when((F.col("line") == "event") & F.col("_log.page").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    lines = read_lines(records.select("value").distinct()).where("valid").select(
        "mid", "ts", F.floor(F.col("ts") / 3_600_000).alias("hour"), page.alias("views"),
        F.when(page == 1, F.col("_log.page.page_id")).alias("page_id"))
    entry = F.when(F.col("page_id").isNotNull(), F.struct("ts", "page_id"))
    lines = lines.select("mid", "hour", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"), F.lit(1).alias("log_lines"),
                         F.col("views").alias("page_views"), entry.alias("first"), entry.alias("last"))

    def joined(parts: DataFrame, *key: str) -> DataFrame:
        order = Window.partitionBy(*key).orderBy("start_ts", "end_ts")
        new = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(order) >= gap, F.lit(True))
        cut = parts.withColumn("new", new.cast("int")).withColumn("visit", F.sum("new").over(order))
        return cut.groupBy(*key, "visit").agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("log_lines").alias("log_lines"),
            F.sum("page_views").alias("page_views"), F.min("first").alias("first"), F.max("last").alias("last")).drop("visit")

    return joined(joined(lines, "mid", "hour"), "mid").select(
        "mid", "start_ts", "end_ts", F.to_date(F.timestamp_millis("start_ts")).alias("dt"), "log_lines", "page_views",
        F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"))
