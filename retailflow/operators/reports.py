"""Reports over the daily-active-device and wide order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.logs import first_start_hour

AMOUNT = "decimal(38,2)"


def dau_total(starts: DataFrame) -> DataFrame:
    """Distinct devices per day over valid start logs."""
    return starts.groupBy("dt").agg(F.count_distinct("mid").alias("dau"))


def dau_total_approx(starts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (relative standard
    deviation ``rsd``); fixed-size sketches merge across tasks."""
    return starts.groupBy("dt").agg(F.approx_count_distinct("mid", rsd).alias("dau_approx"))


def device_summaries(starts: DataFrame, precision: int = 14) -> DataFrame:
    """A HyperLogLog sketch of each day's devices (some 10 KB, about 1 % error); sketches can be merged."""
    return starts.groupBy("dt").agg(F.hll_sketch_agg("mid", precision).alias("devices"))


def devices_by_period(summaries: DataFrame) -> DataFrame:
    """Approximate distinct devices per calendar week (from Monday) and month, from daily summaries."""
    periods = F.explode(F.array(*[F.struct(
        F.lit(p).alias("period"), F.trunc("dt", p).alias("period_start")) for p in ("week", "month")])).alias("p")
    return summaries.select("devices", periods).groupBy("p.period", "p.period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_approx"))


def dau_hourly(starts: DataFrame) -> DataFrame:
    """Devices per day and hour of their first start that day."""
    return first_start_hour(starts).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("dau"))


def new_devices(starts: DataFrame) -> DataFrame:
    """Devices whose first day is each day; every active day appears, maybe with 0."""
    first_day = starts.groupBy("mid").agg(F.min("dt").alias("dt"))
    counts = first_day.groupBy("dt").agg(F.count(F.lit(1)).alias("new_mid"))
    days = starts.select("dt").distinct()
    return days.join(counts, "dt", "left").select("dt", F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid"))


def device_retention(starts: DataFrame) -> DataFrame:
    """How many of each day's new devices are active on each later day.

    ``day_number`` 0 is the first day itself; days without a returning device have no row.
    """
    active = starts.select("mid", "dt").distinct()
    first = F.min("dt").over(Window.partitionBy("mid")).alias("first_dt")
    counts = active.select("dt", first).groupBy("first_dt", F.date_diff("dt", "first_dt").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_devices"))
    new = F.max(F.when(F.col("day_number") == 0, F.col("active_devices"))).over(Window.partitionBy("first_dt"))
    return counts.withColumn("new_devices", new).select(
        "first_dt", "day_number", "new_devices", "active_devices",
        (F.col("active_devices") / F.col("new_devices")).alias("rate"))


def device_differences(stream: DataFrame, backfill: DataFrame) -> DataFrame:
    """Days on which two daily active device tables hold different devices, with counts of each side."""
    sides = stream.select("dt", "mid", F.lit(1).alias("s"), F.lit(0).alias("b")).unionByName(
        backfill.select("dt", "mid", F.lit(0).alias("s"), F.lit(1).alias("b")))
    devices = sides.groupBy("dt", "mid").agg(F.max("s").alias("s"), F.max("b").alias("b"))
    return devices.groupBy("dt").agg(
        F.sum("s").alias("stream_devices"), F.sum("b").alias("backfill_devices"),
        F.count_if(F.col("s") < F.col("b")).alias("missing_devices"),
        F.count_if(F.col("s") > F.col("b")).alias("extra_devices"),
    ).where("missing_devices + extra_devices > 0")


def hour_compare(hourly: DataFrame, days: DataFrame, value: str, zero) -> DataFrame:
    """Each day's hourly ``value`` beside the same hour of the day before, on a
    24-hour axis (missing as 0).  The axis is generated per day, not joined."""
    axis = days.select("dt", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select(
        "dt", F.lpad(F.col("h").cast("string"), 2, "0").alias("hr")
    )
    today = hourly.select("dt", "hr", F.col(value).alias("today"))
    yesterday = hourly.select(F.date_add("dt", 1).alias("dt"), "hr", F.col(value).alias("yesterday"))
    return (
        axis.join(today, ["dt", "hr"], "left")
        .join(yesterday, ["dt", "hr"], "left")
        .select("dt", "hr", F.coalesce("today", zero).alias("today"), F.coalesce("yesterday", zero).alias("yesterday"))
    )


def revenue_total(wide: DataFrame) -> DataFrame:
    """Sum of allocated line amounts per day (0 when all shares are null)."""
    return wide.groupBy("dt").agg(
        F.coalesce(F.sum("final_detail_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount")
    )


def revenue_hourly(wide: DataFrame) -> DataFrame:
    """Sum of allocated line amounts per day and hour of order creation."""
    hr = F.lpad(F.hour("create_time").cast("string"), 2, "0")
    return wide.groupBy("dt", hr.alias("hr")).agg(
        F.coalesce(F.sum("final_detail_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount")
    )


def brand_revenue_series(wide: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Allocated revenue per brand in tumbling windows of order time.

    Brand id and name are two grouping columns (a null is its own group and
    names stay intact); ``stat_time`` is the window start, epoch-aligned, and
    lines without an order time form their own null window.
    """
    return (
        wide.groupBy(window_start("create_time", window_seconds).alias("stat_time"),
                     F.col("tm_id").alias("trademark_id"), F.col("tm_name").alias("trademark_name"))
        .agg(F.coalesce(F.sum("final_detail_amount"), F.lit(0)).cast(AMOUNT).alias("amount"))
    )


def window_start(ts: str, window_seconds: int):
    """Start of the epoch-aligned tumbling window holding ``ts`` (null stays
    null, so rows without a time keep their own group)."""
    micros = F.unix_micros(F.col(ts))
    step = F.lit(int(window_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def top_brands(series: DataFrame, n: int = 10, start_time=None, end_time=None) -> DataFrame:
    """The ``n`` brands with the largest summed amount in ``[start, end]``.

    Ties: smaller brand id, then name, nulls last.  The sort runs as a
    per-partition top-n followed by a merge of ``n`` rows per partition.
    """
    s = series
    if start_time is not None:
        s = s.where(F.col("stat_time") >= F.lit(start_time).cast("timestamp"))
    if end_time is not None:
        s = s.where(F.col("stat_time") <= F.lit(end_time).cast("timestamp"))
    sums = s.groupBy("trademark_id", "trademark_name").agg(F.sum("amount").cast(AMOUNT).alias("amount"))
    return sums.orderBy(
        F.col("amount").desc_nulls_last(), F.col("trademark_id").asc_nulls_last(), F.col("trademark_name").asc_nulls_last()
    ).limit(n)


def province_sales(wide: DataFrame) -> DataFrame:
    """Units and allocated revenue per province name."""
    return wide.groupBy("province_name").agg(
        F.sum("sku_num").cast("bigint").alias("units"),
        F.sum("final_detail_amount").cast(AMOUNT).alias("amount"),
    )


METRIC_NAMES = {"dau": "Active devices", "new_mid": "New devices", "order_amount": "Revenue"}


def headline_totals(dau: DataFrame, new: DataFrame, revenue: DataFrame) -> DataFrame:
    """Three rows per day (active devices, new devices, revenue); missing is 0.

    The daily metrics are united in long form and grouped once, so no day is lost,
    the null day of undated orders included.
    """
    long = None
    for frame, key in ((dau, "dau"), (new, "new_mid"), (revenue, "order_amount")):
        part = frame.select("dt", F.lit(key).alias("id"), F.col(key).cast(AMOUNT).alias("value"))
        long = part if long is None else long.unionByName(part)
    days = long.groupBy("dt").agg(*[F.sum(F.when(F.col("id") == key, F.col("value"))).alias(key) for key in METRIC_NAMES])
    metrics = F.array(*[
        F.struct(F.lit(key).alias("id"), F.lit(name).alias("name"),
                 F.coalesce(F.col(key), F.lit(0)).cast(AMOUNT).alias("value"))
        for key, name in METRIC_NAMES.items()])
    return days.select("dt", F.explode(metrics).alias("metric")).select("dt", "metric.*")


def bought_together(lines: DataFrame, n: int = 10) -> DataFrame:
    """For each SKU the ``n`` others that share most orders with it, ties by smaller id.

    An order counts once per pair of SKUs.  Pairs are counted in one direction and turned
    round afterwards, which halves the shuffle.
    """
    items = lines.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    other = items.select("order_id", F.col("sku_id").alias("other_sku_id"))
    pairs = (items.join(other, "order_id").where("sku_id < other_sku_id").groupBy("sku_id", "other_sku_id")
             .agg(F.count("*").alias("orders_together")))
    both = pairs.union(pairs.select("other_sku_id", "sku_id", "orders_together"))
    order = Window.partitionBy("sku_id").orderBy(F.desc("orders_together"), "other_sku_id")
    top = both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
    baskets = items.groupBy("sku_id").agg(F.count("*").alias("orders"))
    return top.join(baskets, "sku_id").select(
        "sku_id", "other_sku_id", "place", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share"))
