"""Copies of the source tables kept from their change feed: as they stand now, and as they were.

The commit time orders the changes of a row, not their arrival; of changes committed in
the same second the one with the larger feed offset counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampType

from retailflow.functions.parse import text_date, text_time, whole_number
from retailflow.operators.cdc import decode_envelopes

CHANGE_TYPES = ("insert", "update", "delete", "bootstrap-insert")
KEY = ("table_name", "row_id")


def table_changes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The changes of all tables in the row feed, and the records to quarantine.

    Changes have ``table_name, row_id, change_offset, commit_ts, deleted, data``.
    Quarantined are records that are no envelopes, and changes whose row id or commit time
    is not a whole number; markers and changes without data are neither.
    """
    env = decode_envelopes(records)
    change = F.col("decodable") & F.col("change_type").isin(*CHANGE_TYPES) & F.col("data").isNotNull()
    timed = F.col("row_id").isNotNull() & F.col("commit_ts").isNotNull()
    changes = env.where(change & timed).select(
        *KEY, "change_offset", "commit_ts", (F.col("change_type") == "delete").alias("deleted"), "data")
    return changes, env.where(~F.col("decodable") | (change & ~timed)).select("change_offset", "received_at", "value")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change of each row, deletes included.

    Its result can be united with further changes and reduced again, in any order: a
    delete stays as a marker, so that no older change brings the row back.
    """
    rest = [c for c in changes.columns if c not in KEY]
    latest = F.max_by(F.struct(*rest), F.struct("commit_ts", "change_offset")).alias("row")
    return changes.groupBy(*KEY).agg(latest).select(*KEY, "row.*").select(*changes.columns)


def row_versions(changes: DataFrame) -> DataFrame:
    """Every version of each row with its validity: ``valid_from`` up to, not including, ``valid_to``.

    A delete ends the version before it and starts none.
    """
    counted = F.max_by(F.struct("deleted", "data"), "change_offset").alias("row")
    moments = changes.groupBy(*KEY, "commit_ts").agg(counted)
    until = F.lead("commit_ts").over(Window.partitionBy(*KEY).orderBy("commit_ts"))
    return moments.withColumn("until", until).where("not row.deleted").select(
        *KEY, F.timestamp_seconds("commit_ts").alias("valid_from"), F.timestamp_seconds("until").alias("valid_to"),
        "row.data")


def valid_at(facts: DataFrame, versions: DataFrame, key: Column, moment: Column) -> DataFrame:
    """Facts with the columns of the version that was valid at their time; nulls where none was.

    ``versions`` has a ``version_of`` key, ``valid_from``, ``valid_to`` and the columns to
    add.  Versions of a key don't overlap, so no fact is repeated.
    """
    begun = versions["valid_from"] <= moment
    open_yet = versions["valid_to"].isNull() | (moment < versions["valid_to"])
    return facts.join(versions, (key == versions["version_of"]) & begun & open_yet, "left").drop(
        "version_of", "valid_from", "valid_to")


def reads_as(text: Column, kind: DataType) -> Column:
    """A member's text as a column's type; null if it does not read."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        return text_date(text)
    if isinstance(kind, TimestampType):
        return text_time(text)
    return text.try_cast("decimal(38,18)" if isinstance(kind, NumericType) else kind)


def table_differences(replica: DataFrame, stored: DataFrame, table: str, key: str) -> DataFrame:
    """Rows on which a table's replica and the table itself disagree.

    ``problem`` is 'duplicate' for a key that several stored rows share, else 'missing'
    from the replica, 'extra' in it, or 'different'; then ``differing_columns`` names the
    columns.  Only members that the replica's ``data`` has are compared: numbers by value,
    times as UTC, texts exactly, null only with null.
    """
    columns = [f for f in stored.schema.fields if f.name != key]
    rows = stored.select(whole_number(F.col(key).cast("string")).alias("row_id"), F.struct(
        *[F.col(f.name) for f in columns]).alias("stored")).where("row_id is not null")
    rows = rows.groupBy("row_id").agg(F.count("*").alias("times"), F.first("stored").alias("stored"))
    copies = replica.where(F.col("table_name") == table).select(
        "row_id", F.from_json("data", "map<string,string>").alias("copy"))

    def differs(name: str, kind: DataType) -> Column:
        text, value = F.get(F.map_values(F.map_filter("copy", lambda k, v: k == name)), F.lit(0)), F.col("stored")[name]
        same = F.when(text.isNull(), value.isNull()).otherwise(F.coalesce(reads_as(text, kind) == value, F.lit(False)))
        return F.when(F.map_contains_key("copy", name) & ~same, F.lit(name))

    names = F.array_sort(F.array_compact(F.array(*[differs(f.name, f.dataType) for f in columns])))
    problem = (F.when(F.col("times") > 1, "duplicate").when(F.col("copy").isNull(), "missing")
               .when(F.col("times").isNull(), "extra").when(F.size("names") > 0, "different"))
    return (rows.join(copies, "row_id", "full_outer").withColumn("names", names).withColumn("problem", problem)
            .where("problem is not null").select(
                F.lit(table).alias("table_name"), "row_id", "problem",
                F.when(F.col("problem") == "different", F.col("names")).alias("differing_columns")))
