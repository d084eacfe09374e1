"""Dimension operators: current state from changes, user bands, SKU names,
calendar and holidays, product families rebuilt from SKUs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Default labels of the age bands and genders.
AGE_BANDS = ("under_20", "20_to_30", "over_30")
GENDER_NAMES = ("male", "female")
DEFAULT_AS_OF = dt.date(2024, 3, 15)


def current_state(changes: DataFrame, key: str, columns: Sequence[str], apply_deletes: bool = False,
                  seq: str = "change_offset", op: str = "change_type") -> DataFrame:
    """Latest change per key wins (largest ``seq``), whatever its type.

    A delete is applied like any change unless ``apply_deletes`` is set, in
    which case a winning delete removes the key.  ``max_by`` aggregates
    partially, so a hot key costs one row per task before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in columns], F.col(op).alias("_op"), F.col(seq).alias("_seq"))
    winners = changes.groupBy(key).agg(F.max_by(payload, F.col(seq)).alias("_w"))
    if apply_deletes:
        winners = winners.where(~F.lower(F.col("_w._op")).isin("delete"))
    return winners.select(key, *[F.col("_w").getField(c).alias(c) for c in columns], F.col("_w._seq").alias("_seq"))


def age_years(birthday: Column, as_of: dt.date | str | Column) -> Column:
    """Whole 365-day periods from ``birthday`` to ``as_of`` (a date or a date column), rounded down."""
    day = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.floor(F.datediff(day, birthday) / F.lit(365)).cast("int")


def age_band(age: Column, labels: Sequence[str] = AGE_BANDS) -> Column:
    """Below 20, 20 to 30 inclusive, above 30; null for an unknown age."""
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 20, F.lit(labels[0]))
            .when(age <= 30, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def gender_label(gender: Column, labels: Sequence[str] = GENDER_NAMES) -> Column:
    """``M`` exactly is male; everything else, null included, is female."""
    return F.when(gender.eqNullSafe(F.lit("M")), F.lit(labels[0])).otherwise(F.lit(labels[1]))


def user_profile(users: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                 age_labels: Sequence[str] = AGE_BANDS, gender_labels: Sequence[str] = GENDER_NAMES) -> DataFrame:
    """Users with ``age_group`` and ``gender_name`` as of a date."""
    return users.select(
        "id", "user_level", "birthday", "gender",
        age_band(age_years(F.col("birthday"), as_of), age_labels).alias("age_group"),
        gender_label(F.col("gender"), gender_labels).alias("gender_name"),
    )


def trademark_names(trademarks: DataFrame) -> DataFrame:
    """Brand name per brand key text; several rows of one key give the smallest name."""
    return trademarks.groupBy(F.col("tm_id").alias("tm_key")).agg(F.min("tm_name").alias("tm_name"))


def denormalize_sku(skus: DataFrame, spus: DataFrame, trademarks: DataFrame, categories: DataFrame) -> DataFrame:
    """SKUs with brand, level-3 category and product family names.

    ``trademarks`` is keyed by the brand key's text (``tm_key``) and matched to
    the plain decimal spelling of ``tm_id``; ``spus`` is ``(id, spu_name)`` and
    ``categories`` ``(id, name)``.  Left joins: a miss keeps the SKU with nulls.
    """
    tm = trademarks.select("tm_key", "tm_name")
    cat = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category3_name"))
    spu = spus.select(F.col("id").alias("_spu_id"), "spu_name")
    return (
        skus.join(tm, skus["tm_id"].cast("string") == tm["tm_key"], "left")
        .join(cat, skus["category3_id"] == cat["_cat_id"], "left")
        .join(spu, skus["spu_id"] == spu["_spu_id"], "left")
        .drop("tm_key", "_cat_id", "_spu_id")
    )


def calendar(years: DataFrame, workdays: Sequence[int] = (2, 3, 4, 5, 6)) -> DataFrame:
    """One row per day of each year in ``years`` (column ``year``).

    ``date_id`` is ``yyyyMMdd``; ``week_id`` the ISO week; ``week_day`` has
    Sunday = 1; ``is_workday`` is 1 on the given ``week_day`` values (default
    Monday to Friday); ``holiday_id`` starts at 0.
    """
    days = years.select(
        F.explode(F.sequence(F.make_date(F.col("year"), F.lit(1), F.lit(1)),
                             F.make_date(F.col("year"), F.lit(12), F.lit(31)))).alias("d")
    )
    return days.select(
        F.date_format("d", "yyyyMMdd").cast("int").alias("date_id"),
        F.weekofyear("d").alias("week_id"),
        F.dayofweek("d").alias("week_day"),
        F.dayofmonth("d").alias("day"),
        F.month("d").alias("month"),
        F.quarter("d").alias("quarter"),
        F.year("d").alias("year"),
        F.when(F.dayofweek("d").isin(*workdays), F.lit(1)).otherwise(F.lit(0)).alias("is_workday"),
        F.lit(0).alias("holiday_id"),
    )


def tag_holidays(holidays: DataFrame, workdays: Sequence[int] = (2, 3, 4, 5, 6)) -> DataFrame:
    """Calendar of every year in ``holidays``, each day tagged with the lowest
    holiday id whose range (same year, bounds inclusive) covers it, else 0.

    The range join is an equi-join on year plus a between condition.
    """
    years = holidays.where(F.col("year_id").isNotNull()).select(F.col("year_id").alias("year")).distinct()
    cal = calendar(years, workdays).drop("holiday_id")
    ranges = (holidays.where(
        F.col("year_id").isNotNull() & F.col("start_date_id").isNotNull() & F.col("end_date_id").isNotNull()
    ).select("year_id", "holiday_id", "start_date_id", "end_date_id"))
    cond = (cal["year"] == ranges["year_id"]) & cal["date_id"].between(ranges["start_date_id"], ranges["end_date_id"])
    tagged = cal.join(ranges, cond, "left").groupBy(*cal.columns).agg(F.min("holiday_id").alias("holiday_id"))
    return tagged.select(*cal.columns, F.coalesce("holiday_id", F.lit(0)).alias("holiday_id"))


def spu_from_skus(skus: DataFrame) -> DataFrame:
    """Product families rebuilt from SKUs.

    Per ``spu_id``: SKU count, the largest SKU name cut just after its first
    space at position 9 or later ('' without one), and the largest category
    and brand, each taken independently.
    """
    agg = skus.groupBy("spu_id").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.max("sku_name").alias("m"),
        F.max("category3_id").alias("category3_id"),
        F.max("tm_id").alias("tm_id"),
    )
    cut = F.locate(" ", F.col("m"), 9)
    name = F.when(F.col("m").isNull(), F.lit(None).cast("string")).when(cut == 0, F.lit("")).otherwise(
        F.expr("substring(m, 1, locate(' ', m, 9))")
    )
    return agg.select("spu_id", name.alias("spu_name"), "sku_count", "category3_id", "tm_id")
