"""Jobs that keep the source tables from their change feed, check them, and look into their past."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.functions.parse import once
from retailflow.operators import cdc, orders, replica
from retailflow.operators.dimensions import age_band, age_years, gender_label
from retailflow.plans import feeds
from retailflow.session import run_folder, use_utc
from retailflow.sinks.tables import read_back, rebuilt_by_day
from retailflow.sources.tables import read_table, row_changes

ROWS = schemas.columns_schema(
    "row_id bigint, change_offset bigint, commit_ts bigint, deleted boolean, data string, table_name string")
AUDITED_TABLES = {
    "order_info": "id", "order_detail": "id", "user_info": "id", "sku_info": "id", "spu_info": "id",
    "base_category3": "id", "base_trademark": "tm_id", "base_province": "id",
}


def fold_changes(spark: SparkSession, records: DataFrame, root: str, run: int) -> DataFrame:
    """Fold new feed records into the stored copies of all tables, and return those.

    Each run reads the copies that the run before it wrote (one row per key, deleted ones
    included) and the new records, never older ones, and writes the next copies to
    ``run=<number>``; a run that is repeated replaces its own.  Records may come again or
    late.  Those that do not decode are stored under ``quarantine``.
    """
    changes, rejects = replica.table_changes(records)
    rejects.write.mode("overwrite").parquet(f"{root}/quarantine/run={run}")
    before = read_back(spark, f"{root}/rows/run={run - 1}", ROWS)
    return rebuilt_by_day(replica.latest_changes(before.unionByName(changes)), f"{root}/rows/run={run}", "table_name")


def replica_rows(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The copies of all source tables after the whole stored feed."""
    use_utc(spark)
    rows = fold_changes(spark, row_changes(spark, base_dir), out_path or run_folder(spark, "source_replica"), 0)
    return rows.where(~F.col("deleted"))


def source_table_replica(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of every source table, one per key, with updates and deletes applied."""
    return replica_rows(spark, base_dir).select("table_name", "row_id", "change_offset", "commit_ts", "data")


def source_replica_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that are missing, left over, doubled or different between the replica and the stored tables."""
    copies = replica_rows(spark, base_dir)
    parts = [replica.table_differences(copies, read_table(spark, base_dir, table), table, key)
             for table, key in AUDITED_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def dimension_history(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every version of the six dimensions with its validity period, stored per dimension."""
    use_utc(spark)
    path = out_path or run_folder(spark, "dimension_history")
    changes, rejects = replica.table_changes(row_changes(spark, base_dir))
    rejects.write.mode("overwrite").parquet(f"{path}/quarantine")
    versions = replica.row_versions(changes.where(F.col("table_name").isin(*schemas.DIMENSION_TABLES)))
    return rebuilt_by_day(versions, f"{path}/versions", "table_name")


def typed_versions(history: DataFrame, table: str) -> DataFrame:
    """The versions of one dimension with its typed members, for ``replica.valid_at``."""
    data = F.from_json("data", schemas.text_struct(*cdc.member_names(table)))
    rows = once(history.where(F.col("table_name") == table), data, "_row")
    return rows.select(F.col("row_id").alias("version_of"), "valid_from", "valid_to", *cdc.typed_members(table)).drop("id")


def order_wide_as_of(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The wide order table with province, buyer and product as they were when each order was placed.

    An attribute is null where its dimension had no valid version at that time.  Only the
    days at hand are replaced in ``out_path``.
    """
    path = out_path or run_folder(spark, "order_wide_as_of")
    history = dimension_history(spark, base_dir, f"{path}/history")
    routed = feeds.routed_row_changes(spark, base_dir).checkpoint(eager=True)
    placed = F.col("create_time")

    headers = feeds.feed_orders(spark, base_dir, routed)
    heads = orders.flag_first_orders(orders.order_time_parts(headers))
    provinces = typed_versions(history, "base_province").withColumnsRenamed(
        {"name": "province_name", "area_code": "province_area_code"}).drop("iso_code")
    users = typed_versions(history, "user_info").withColumn("is_user", F.lit(True)).drop("user_level")
    heads = replica.valid_at(heads, provinces, F.col("province_id").cast("long"), placed)
    heads = replica.valid_at(heads, users, F.col("user_id"), placed).withColumns({
        "user_age_group": age_band(age_years(F.col("birthday"), F.col("create_date"))),
        "user_gender": F.when(F.col("is_user"), gender_label(F.col("gender")))})

    lines = feeds.feed_lines(spark, base_dir, routed).drop("create_time").join(
        headers.select(F.col("id").alias("order_id"), "create_time"), "order_id")
    skus = typed_versions(history, "sku_info").select("version_of", "valid_from", "valid_to", "spu_id", "tm_id", "category3_id")
    lines = replica.valid_at(lines, skus, F.col("sku_id"), placed)
    for table, key, name in (("spu_info", "spu_id", "spu_name"), ("base_trademark", "tm_id", "tm_name"),
                             ("base_category3", "category3_id", "name")):
        versions = typed_versions(history, table).select("version_of", "valid_from", "valid_to", name)
        lines = replica.valid_at(lines, versions, F.col(key), placed)
    lines = lines.withColumnRenamed("name", "category3_name")
    return rebuilt_by_day(orders.order_wide(heads, lines), f"{path}/order_wide")


# DuckDB statement for the replica without its payload, over the row_changes view.
SOURCE_REPLICA_SQL = """
with objects as (
  select change_offset, value::json as j from row_changes
  where value is not null and json_valid(value) and json_type(value) = 'OBJECT'
), changes as (
  select change_offset, j->>'$.table' as table_name, j->>'$.type' as change_type,
         try_cast(j->>'$.ts' as bigint) as commit_ts,
         try_cast(case when j->>'$.table' = 'base_trademark' then j->>'$.data.tm_id' else j->>'$.data.id' end as bigint) as row_id
  from objects
  where json_type(j, '$.table') = 'VARCHAR' and json_type(j, '$.type') = 'VARCHAR' and json_type(j, '$.data') = 'OBJECT'
    and len(json_keys(j, '$.data')) > 0
), ranked as (
  select *, row_number() over (partition by table_name, row_id order by commit_ts desc, change_offset desc) as place
  from changes
  where change_type in ('insert', 'update', 'delete', 'bootstrap-insert') and commit_ts is not null and row_id is not null
)
select table_name, row_id, change_offset, commit_ts from ranked where place = 1 and change_type <> 'delete'
"""
