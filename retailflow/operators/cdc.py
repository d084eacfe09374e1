"""Change-feed operators: decode envelopes, route rows, decode entities.

Two envelope formats arrive: one row per message (lower-case ``type``, ``data``
an object, ``old`` for updates) and batched messages (upper-case ``type``,
``data`` an array of rows whose values are all text).  Row payloads stay JSON
text until routed, then each table's members are read as text and coerced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions.parse import (
    decimal_text,
    digits_number,
    may_hold,
    object_text,
    once,
    text_date,
    text_member,
    text_time,
    whole_number,
    with_json,
)

ROW_FEED = "row_changes"
BATCH_FEED = "batch_changes"


def decode_envelopes(records: DataFrame, batched: bool = False) -> DataFrame:
    """Add the envelope's members and ``decodable``: a JSON object with a text ``table`` and a text ``type``.

    ``table_name`` and ``change_type`` are null unless they are texts.  ``data`` is JSON
    text, null unless it is an object with members, and ``row_id`` the row's key in it; in a
    batched feed ``data`` is an array of texts.
    """
    env = with_json(records, schemas.BATCH_ENVELOPE if batched else schemas.ROW_ENVELOPE, "_env")
    data, table = F.col("_env.data"), F.col("table_name")
    env = env.select("*", *envelope_names())
    if batched:
        payload = [data]
    else:
        env = once(env, F.to_json(data), "_data")
        payload = [object_text(F.col("_data")).alias("data"), whole_number(
            F.when(table == "base_trademark", F.try_variant_get(data, "$.tm_id", "string"))
            .otherwise(F.try_variant_get(data, "$.id", "string"))).alias("row_id")]
    return env.select(*records.columns, "table_name", "change_type", whole_number(F.col("_env.ts")).alias("commit_ts"),
                      *payload).withColumn("decodable", is_envelope())


def envelope_names() -> list[Column]:
    return [text_member(F.col("_env.table")).alias("table_name"), text_member(F.col("_env.type")).alias("change_type")]


def is_envelope() -> Column:
    return F.col("table_name").isNotNull() & F.col("change_type").isNotNull()


def undecodable(records: DataFrame) -> DataFrame:
    """Records of either feed that are no envelopes; their rows are skipped, not read."""
    env = with_json(records, schemas.ENVELOPE_NAMES, "_env").select(*records.columns, *envelope_names())
    return env.where(~is_envelope()).select(*records.columns)


def envelope_rejects(records: DataFrame, feed: str) -> DataFrame:
    """Records that cannot be decoded as envelopes, one row per offset."""
    return (
        undecodable(records)
        .select(F.lit(feed).alias("feed"), "change_offset", "received_at", "value")
        .dropDuplicates(["feed", "change_offset"])
    )


def route_row_changes(
    records: DataFrame,
    order_tables: Sequence[str] = schemas.ORDER_TABLES,
    order_types: Sequence[str] = ("insert",),
    dimension_tables: Sequence[str] = schemas.DIMENSION_TABLES,
) -> DataFrame:
    """Rows of the one-row-per-message feed that the warehouse consumes.

    Keeps records whose ``data`` is a non-empty object and that are either an
    order-table change of a kept type (exact case) or any change to a
    dimension table.  Output: ``change_offset, received_at, table_name, topic,
    change_type, commit_ts, data``.  Copies are not removed here.
    """
    table, kind = F.col("table_name"), F.col("change_type")
    wanted = (table.isin(*order_tables) & kind.isin(*order_types)) | table.isin(*dimension_tables)
    named = records.where(may_hold(F.col("value"), *order_tables, *dimension_tables))
    return decode_envelopes(named).where(F.col("decodable") & wanted & F.col("data").isNotNull()).select(
        "change_offset", "received_at", "table_name", F.concat(F.lit("ods_"), table).alias("topic"), "change_type",
        "commit_ts", "data")


def route_batch_changes(records: DataFrame, kept_types: Sequence[str] = ("INSERT",)) -> DataFrame:
    """One row per element of ``data`` in batched messages of a kept type.

    Output: ``change_offset, received_at, position, table_name, topic,
    change_type, data`` with ``position`` the element index from 0.
    """
    kept = decode_envelopes(records, batched=True).where(F.col("decodable") & F.col("change_type").isin(*kept_types))
    return kept.select(
        "change_offset", "received_at", "table_name", "change_type", F.posexplode("data").alias("position", "data"),
    ).select(
        "change_offset", "received_at", "position", "table_name",
        F.concat(F.lit("ods_"), F.col("table_name")).alias("topic"), "change_type", "data")


def _text(member: Column) -> Column:
    return member


def _trimmed_number(member: Column) -> Column:
    return whole_number(member, trim_blanks=True)


def _money(precision: int, scale: int) -> Callable[[Column], Column]:
    return lambda member: decimal_text(member, precision, scale)


# How each table's members are read from text, in output order.
TYPED_MEMBERS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "order_info": {
        "id": whole_number, "user_id": whole_number, "province_id": lambda m: whole_number(m).try_cast("int"),
        "order_status": _text, "final_total_amount": _money(16, 2), "benefit_reduce_amount": _money(16, 2),
        "original_total_amount": _money(16, 2), "feight_fee": _money(16, 2), "create_time": text_time,
        "operate_time": text_time, "expire_time": text_time, "out_trade_no": _text},
    "order_detail": {
        "id": whole_number, "order_id": whole_number, "sku_id": whole_number, "sku_name": _text,
        "order_price": _money(10, 2), "sku_num": digits_number, "create_time": text_time},
    "base_province": {"id": whole_number, "name": _text, "area_code": _text, "iso_code": _text},
    "user_info": {"id": whole_number, "user_level": _text, "birthday": text_date, "gender": _text},
    "base_trademark": {"id": _trimmed_number, "tm_name": _text},
    "base_category3": {"id": whole_number, "name": _text, "category2_id": whole_number},
    "spu_info": {"id": whole_number, "spu_name": _text},
    "sku_info": {
        "id": whole_number, "spu_id": whole_number, "tm_id": whole_number, "category3_id": whole_number,
        "price": _money(10, 0), "sku_name": _text, "create_time": text_time},
}
TYPED_COLUMNS = {table: tuple(members) for table, members in TYPED_MEMBERS.items()}
# Members under another name in the feed, and members besides the id without which a row is a reject.
SOURCE_NAMES = {"base_trademark": {"id": "tm_id"}}
NEEDED = {"order_info": "create_time", "order_detail": "sku_num"}


def member_names(*tables: str) -> list[str]:
    """The feed's names of all members read for the given tables."""
    return sorted({SOURCE_NAMES.get(t, {}).get(name, name) for t in tables for name in TYPED_MEMBERS[t]})


def typed_members(table: str, row: str = "_row") -> list[Column]:
    """A table's typed members, from a struct of texts."""
    names = SOURCE_NAMES.get(table, {})
    return [read(F.col(row).getField(names.get(name, name))).alias(name) for name, read in TYPED_MEMBERS[table].items()]


def decode_table_rows(routed: DataFrame, table: str) -> DataFrame:
    """Routed rows of one table with their typed members; ``ok`` is false for rows that do not decode.

    Those are rows without a readable id, orders without a creation time, and lines whose
    quantity is not whole digits.
    """
    rows = once(routed.where(F.col("table_name") == table),
                F.from_json(F.col("data"), schemas.text_struct(*member_names(table))), "_row")
    typed = rows.select(*routed.columns, *typed_members(table))
    return typed.withColumn("ok", F.col("id").isNotNull() & F.col(NEEDED.get(table, "id")).isNotNull())


def decode_rows(routed: DataFrame) -> DataFrame:
    """Routed rows of all tables at once: ``row_key``, ``status`` and the ``typed`` members as JSON.

    ``status`` is 'ok', 'reject' (see ``decode_table_rows``) or 'untyped' for tables
    without a declared schema, whose data passes unchanged.
    """
    rows = once(routed, F.from_json(F.col("data"), schemas.text_struct(*member_names(*TYPED_MEMBERS))), "_row")
    table, key, typed = F.col("table_name"), F.lit(None).cast("bigint"), F.lit(None).cast("string")
    for name in TYPED_MEMBERS:
        members = dict(zip(TYPED_MEMBERS[name], typed_members(name)))
        fits = members["id"].isNotNull() & members[NEEDED.get(name, "id")].isNotNull()
        key = F.when(table == name, members["id"]).otherwise(key)
        typed = F.when(table == name, F.when(fits, F.to_json(F.struct(*members.values())))).otherwise(typed)
    status = (F.when(~table.isin(*TYPED_MEMBERS), F.lit("untyped"))
              .when(F.col("typed").isNull(), F.lit("reject")).otherwise(F.lit("ok")))
    return (rows.select(*routed.columns, key.alias("row_key"), typed.alias("typed")).withColumn("status", status)
            .withColumn("typed", F.when(F.col("status") == "untyped", F.col("data")).otherwise(F.col("typed"))))


def canonical_members(data_text: Column) -> Column:
    """A row's members as canonical text: keys sorted, null members dropped, every value as its
    text and decimal numbers without closing zeros, so spellings of the same content compare equal."""
    m = F.map_filter(F.from_json(data_text, "map<string,string>"), lambda k, v: v.isNotNull())
    plain = F.transform_values(m, lambda k, v: F.when(
        v.rlike(r"^-?[0-9]+\.[0-9]*0$"), F.regexp_replace(v, r"\.?0+$", "")).otherwise(v))
    return F.to_json(F.array_sort(F.map_entries(plain)))


def _row_key(table: Column, text: Column) -> Column:
    tm = F.get_json_object(text, "$.tm_id")
    rid = F.get_json_object(text, "$.id")
    return F.when(table == "base_trademark", whole_number(tm, trim_blanks=True)).otherwise(whole_number(rid))


def inserted_rows_by_feed(row_records: DataFrame, batch_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inserted rows of each feed as ``(table_name, row_id, members)``."""
    rows = decode_envelopes(row_records).where("decodable and change_type = 'insert' and data is not null")
    batched = route_batch_changes(batch_records, ("INSERT",))

    def keyed(df: DataFrame) -> DataFrame:
        key = once(df.select("table_name", "data"), _row_key(F.col("table_name"), F.col("data")), "row_id")
        return key.where("row_id is not null").select("table_name", "row_id", canonical_members(F.col("data")).alias("members"))

    return keyed(rows), keyed(batched)


def feed_reconciliation(row_records: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Rows present in only one feed, or held with different values.

    Each feed is reduced to one row per ``(table_name, row_id)`` with the number
    of distinct versions (partial aggregation before the shuffle), then the two
    are full-outer joined on that key.
    """
    rrows, brows = inserted_rows_by_feed(row_records, batch_records)

    def versions(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("table_name", "row_id").agg(
            F.count_distinct("members").alias(f"{tag}_n"), F.min("members").alias(f"{tag}_v")
        )

    joined = versions(rrows, "r").join(versions(brows, "b"), ["table_name", "row_id"], "full_outer")
    in_row = F.col("r_n").isNotNull()
    in_batch = F.col("b_n").isNotNull()
    same = (F.col("r_n") == 1) & (F.col("b_n") == 1) & (F.col("r_v") == F.col("b_v"))
    return joined.where(~(in_row & in_batch & same)).select(
        "table_name",
        "row_id",
        in_row.alias("in_row_feed"),
        in_batch.alias("in_batch_feed"),
        F.when(in_row & in_batch, F.lit(False)).cast("boolean").alias("same_values"),
    )
