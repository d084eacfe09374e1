"""Order operators: time parts, first-order flags, enrichment, the wide
order-by-line table and the exact allocation of the amount paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions.money import from_cents, rounded_share_cents, to_cents
from retailflow.functions.parse import digits_number, two_digit_hour
from retailflow.operators.dimensions import DEFAULT_AS_OF, age_band, age_years, gender_label

UNPAID = "1001"
PAID = "1002"


def order_time_parts(orders: DataFrame) -> DataFrame:
    """Add ``create_date`` (UTC date) and two-digit ``create_hour``."""
    return orders.withColumn("create_date", F.to_date("create_time")).withColumn(
        "create_hour", two_digit_hour(F.col("create_time"))
    )


def first_order_ids(orders: DataFrame) -> DataFrame:
    """``(user_id, first_order_id)``: each user's earliest order by create_time,
    ties by smaller id, a null time after every time.

    A grouped minimum instead of a ranking window: partial aggregation keeps a
    heavy buyer from landing whole in one task.
    """
    key = F.struct(F.col("create_time").isNull().alias("late"), F.col("create_time"), F.col("id"))
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(key).getField("id").alias("first_order_id"))
    )


def flag_first_orders(orders: DataFrame) -> DataFrame:
    """Add ``if_first_order``: '1' for each user's first order, else '0'.

    The first-order ids join back on the order id, which is unique and evenly
    spread, so the join carries no user skew.
    """
    firsts = first_order_ids(orders).select(F.col("first_order_id").alias("_first_id"), F.lit(True).alias("_is_first"))
    return (
        orders.join(firsts, orders["id"] == firsts["_first_id"], "left")
        .withColumn("if_first_order", F.when(F.col("_is_first"), F.lit("1")).otherwise(F.lit("0")))
        .drop("_first_id", "_is_first")
    )


def buyer_status(orders: DataFrame) -> DataFrame:
    """The buyer status table: ``(user_id, if_consumed '1', first_order_id)``."""
    return first_order_ids(orders).select("user_id", F.lit("1").alias("if_consumed"), "first_order_id")


def province_lookup(provinces: DataFrame) -> DataFrame:
    """One row per province id; of several rows the one with the smallest name, a missing name coming last."""
    w = F.min(F.struct(F.col("name").isNull(), "name", "area_code", "iso_code")).alias("p")
    return provinces.groupBy("id").agg(w).select(
        F.col("id").alias("_prov_id"),
        F.col("p.name").alias("province_name"),
        F.col("p.area_code").alias("province_area_code"),
        F.col("p.iso_code").alias("province_iso_code"),
    )


def enrich_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add province name, area code and ISO code (left join)."""
    p = province_lookup(provinces)
    return orders.join(p, orders["province_id"].cast("bigint") == p["_prov_id"], "left").drop("_prov_id")


def enrich_user(orders: DataFrame, users: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Add ``user_age_group`` and ``user_gender`` (left join on user id).

    Users grow with the data: Spark picks the join by their size in bytes, and
    adaptive execution splits the hot buyers of a shuffle join.
    """
    prof = users.select(
        F.col("id").alias("_user_id"),
        age_band(age_years(F.col("birthday"), as_of)).alias("user_age_group"),
        gender_label(F.col("gender")).alias("user_gender"),
    )
    return orders.join(prof, orders["user_id"] == prof["_user_id"], "left").drop("_user_id")


def enrich_orders(orders: DataFrame, provinces: DataFrame, users: DataFrame,
                  as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Time parts, first-order flag, province and user attributes."""
    flagged = flag_first_orders(order_time_parts(orders))
    return enrich_user(enrich_province(flagged, provinces), users, as_of)


def valid_quantity_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored lines into those whose quantity is whole digits (read as a
    number) and the quarantined rest."""
    n = digits_number(F.col("sku_num"))
    tagged = lines.withColumn("_n", n)
    good = tagged.where(F.col("_n").isNotNull()).withColumn("sku_num", F.col("_n")).drop("_n")
    bad = tagged.where(F.col("_n").isNull()).drop("_n")
    return good, bad


def enrich_lines(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Add SPU, brand and category ids and names from the denormalised SKUs."""
    s = (skus.select(
        F.col("id").alias("_sku_id"), "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"
    ))
    return lines.join(s, lines["sku_id"] == s["_sku_id"], "left").drop("_sku_id")


def join_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join of lines with their order headers into the wide columns.

    Time, user, province, status, amounts and flag come from the header; the
    line's ``order_price`` becomes ``sku_price`` and ``create_date`` becomes
    ``dt``.  The join shuffles both sides on the order id, a partitioning the
    allocation window then reuses.
    """
    h = headers.select(
        F.col("id").alias("order_id"), "order_status", "create_time", "user_id", "benefit_reduce_amount",
        "feight_fee", "original_total_amount", "final_total_amount", "if_first_order", "province_name",
        "province_area_code", "user_age_group", "user_gender", F.col("create_date").alias("dt"),
    )
    li = lines.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", F.col("order_price").alias("sku_price"),
        "sku_num", "sku_name", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
    )
    return li.join(h, "order_id", "inner")


def allocate_payment(wide: DataFrame, order_key: str = "order_id",
                     line_key: str | list[str] = "order_detail_id") -> DataFrame:
    """Add ``final_detail_amount``: the amount paid spread over an order's lines.

    Lines are taken by ``line_key``.  ``a = sku_price * sku_num``; the first
    line whose running ``a`` equals the original total takes the amount paid
    minus the earlier shares; every other line gets its proportional share,
    rounded half up to cents (0 when the total is 0).  Null totals give null.
    """
    order = Window.partitionBy(order_key).orderBy(line_key)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    a = to_cents(F.col("sku_price") * F.col("sku_num"))
    t = to_cents(F.col("original_total_amount"))
    f = to_cents(F.col("final_total_amount"))
    staged = (
        wide.withColumn("_a", a)
        .withColumn("_t", t)
        .withColumn("_f", f)
        .withColumn("_run", F.sum("_a").over(upto))
        .withColumn("_hit", F.coalesce((F.col("_run") == F.col("_t")), F.lit(False)))
        .withColumn("_share", rounded_share_cents(F.col("_f"), F.col("_a"), F.col("_t")))
        .withColumn("_hits_before", F.sum(F.col("_hit").cast("int")).over(before))
        .withColumn("_shares_before", F.sum("_share").over(before))
    )
    closing = F.col("_hit") & (F.coalesce(F.col("_hits_before"), F.lit(0)) == 0)
    cents = F.when(F.col("_t").isNull() | F.col("_f").isNull(), F.lit(None)).when(
        closing, F.col("_f") - F.coalesce(F.col("_shares_before"), F.lit(0))
    ).otherwise(F.col("_share"))
    return staged.withColumn("final_detail_amount", from_cents(cents)).drop(
        "_a", "_t", "_f", "_run", "_hit", "_share", "_hits_before", "_shares_before"
    )


def order_wide(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The wide order-by-line table with allocated amounts, in its column order."""
    return allocate_payment(join_order_lines(headers, lines)).select(*schemas.ORDER_WIDE_COLUMNS)


def current_facts(deltas: DataFrame) -> DataFrame:
    """One row per day and order line: the one of the latest batch, taken whole.

    Its result can be united with later batches and reduced again.
    """
    rest = [c for c in deltas.columns if c not in ("dt", "order_detail_id")]
    latest = deltas.groupBy("dt", "order_detail_id").agg(F.max_by(F.struct(*rest), "batch_id").alias("row"))
    return latest.select("dt", "order_detail_id", "row.*").select(*deltas.columns)


def unpaid_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly unpaid."""
    return orders.where(F.col("order_status") == UNPAID)


def payment_facts(orders: DataFrame, do_date: dt.date | str) -> DataFrame:
    """Paid orders created or changed on ``do_date``; payment time is the last
    change time, else the creation time."""
    day = F.lit(str(do_date)).cast("date")
    on_day = (F.to_date("create_time") == day) | (F.to_date("operate_time") == day)
    return orders.where((F.col("order_status") == PAID) & F.coalesce(on_day, F.lit(False))).select(
        F.col("id").alias("order_id"), "out_trade_no", "user_id",
        F.col("final_total_amount").alias("total_amount"),
        F.coalesce("operate_time", "create_time").alias("payment_time"),
    )


def order_status_log(orders: DataFrame) -> DataFrame:
    """A creation row per order (status unpaid at create_time) and a
    current-status row per changed order; coinciding rows both stay."""
    created = orders.where(F.col("create_time").isNotNull()).select(
        F.col("id").alias("order_id"), F.lit(UNPAID).alias("order_status"), F.col("create_time").alias("operate_time")
    )
    changed = orders.where(F.col("operate_time").isNotNull()).select(
        F.col("id").alias("order_id"), "order_status", "operate_time"
    )
    return created.unionByName(changed)


def unmatched_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders without lines (side 'order') and lines without an order (side
    'line'), as two anti joins on the order id."""
    ids = orders.select("id")
    refs = lines.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("id")).distinct()
    lonely = ids.join(refs, "id", "left_anti").select(
        F.lit("order").alias("side"), "id", F.col("id").alias("order_id")
    )
    l = lines.select("id", "order_id")
    orphans = l.join(ids.select(F.col("id").alias("_oid")), l["order_id"] == F.col("_oid"), "left_anti").select(
        F.lit("line").alias("side"), "id", "order_id"
    )
    return lonely.unionByName(orphans)


def pair_by_arrival(headers: DataFrame, lines: DataFrame, tolerance_seconds: float = 20.0) -> DataFrame:
    """Pair each line with its order's header when their arrivals differ by
    strictly less than the tolerance, in either direction.

    ``headers``: ``(id, received_at)``; ``lines``: ``(id, order_id,
    received_at)``.  An equi-join on the order id with a range condition, so no
    pairs are formed across orders.  One row per ``(order_id,
    order_detail_id)``, keeping the earliest arriving pair.
    """
    h = headers.select(F.col("id").alias("order_id"), F.col("received_at").alias("header_received_at")).distinct()
    li = lines.select(F.col("id").alias("order_detail_id"), "order_id",
                      F.col("received_at").alias("line_received_at")).distinct()
    gap = F.abs(F.unix_micros("header_received_at") - F.unix_micros("line_received_at"))
    pairs = li.join(h, "order_id").where(gap < F.lit(int(round(tolerance_seconds * 1_000_000))))
    first = F.min(F.struct("header_received_at", "line_received_at")).alias("p")
    return pairs.groupBy("order_id", "order_detail_id").agg(first).select(
        "order_id", "order_detail_id", "p.header_received_at", "p.line_received_at"
    )
