"""Keyword search over order lines and product families, and bulk lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.text import highlight, matches_keyword


def keyword_lines(wide: DataFrame, date: dt.date | str, keyword: str) -> DataFrame:
    """A day's wide rows whose product name shares a token with ``keyword``."""
    day = F.lit(str(date)).cast("date")
    return wide.where((F.col("dt") == day) & matches_keyword(F.col("sku_name"), keyword))


def page(df: DataFrame, order_cols, start: int, size: int) -> DataFrame:
    """Rows ``start+1 .. start+size`` in the given order (a bounded top-k)."""
    return df.orderBy(*order_cols).offset(start).limit(size)


def sale_detail(wide: DataFrame, date: dt.date | str, keyword: str, start: int = 0, size: int = 20) -> DataFrame:
    """One page of a day's keyword-matching lines with the total match count.

    The total is a distributed count; only that number reaches the driver.
    """
    matches = keyword_lines(wide, date, keyword)
    total = matches.count()
    cols = ["order_detail_id", "order_id", "create_time", "sku_id", "sku_name", "sku_price", "sku_num",
            "final_detail_amount", "user_gender", "user_age_group"]
    return page(matches.select(*cols), [F.col("order_detail_id").asc()], start, size).select(
        F.lit(total).cast("bigint").alias("total"), *cols
    )


def buyer_breakdown(wide: DataFrame, date: dt.date | str, keyword: str) -> DataFrame:
    """Count and share of the matches by buyer gender and by age band."""
    matches = keyword_lines(wide, date, keyword).select("user_gender", "user_age_group")
    both = matches.select(
        F.explode(F.array(
            F.struct(F.lit("gender").alias("dimension"), F.col("user_gender").alias("name")),
            F.struct(F.lit("age").alias("dimension"), F.col("user_age_group").alias("name")),
        )).alias("d")
    ).select("d.dimension", "d.name")
    counts = both.groupBy("dimension", "name").agg(F.count(F.lit(1)).alias("value"))
    totals = counts.groupBy("dimension").agg(F.sum("value").alias("_total"))
    return counts.join(totals, "dimension").select(
        "dimension", "name", F.col("value").cast("bigint").alias("value"),
        (F.col("value") / F.col("_total")).cast("double").alias("share"),
    )


def search_documents(spus: DataFrame, skus: DataFrame, text: str, sku_id: int, descending: bool = True,
                     start: int = 0, size: int = 20) -> DataFrame:
    """Product families whose name shares a token with ``text`` and whose SKU
    list holds ``sku_id``; sorted by id, paged, hits highlighted.

    Holding the SKU is a semi-join against the SKUs with that id, so no
    family's SKU list is ever gathered.
    """
    holders = skus.where(F.col("id") == F.lit(sku_id)).select(F.col("spu_id").alias("id")).distinct()
    matches = spus.where(matches_keyword(F.col("spu_name"), text)).join(holders, "id", "left_semi")
    total = matches.count()
    order = F.col("id").desc() if descending else F.col("id").asc()
    return page(matches.select("id", "spu_name"), [order], start, size).select(
        F.lit(total).cast("bigint").alias("total"), "id", "spu_name",
        highlight(F.col("spu_name"), text).alias("highlighted"),
    )


def get_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is in ``ids`` (column ``id``); repeats and unknown ids
    are harmless (a semi-join)."""
    return docs.join(ids.select("id").distinct(), "id", "left_semi")
