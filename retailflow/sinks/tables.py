"""Table writers that are safe to repeat.

* ``write_by_day`` replaces only the day partitions present in the data
  (dynamic partition overwrite), so a backfill of some days leaves the rest.
* ``commit_batch`` writes a micro-batch's rows under its batch id with
  overwrite, so a replayed batch replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retailflow.session import run_folder

FOLD_EVERY = 20
KEYS_IN_RANGE = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Used where several later steps read a result that is dear to compute: the
    written table survives lost executors and cuts the lineage.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_day(df: DataFrame, path: str, day_col: str = "dt") -> None:
    """Write ``df`` partitioned by day, replacing only the days it holds.

    Rows are brought together by day first, so that not every task writes a file for
    every day; large days are split again.
    """
    (df.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))


def written(spark: SparkSession, path: str, schema: StructType, base: str | None = None) -> DataFrame | None:
    """A written table, or the parts of the table ``base`` that a pattern names; None if nothing is there.

    Only a missing folder counts as nothing: any other fault is raised.
    """
    try:
        return spark.read.schema(schema).option("basePath", base or path).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_back(spark: SparkSession, path: str, schema: StructType, base: str | None = None) -> DataFrame:
    """What ``written`` finds, or an empty table."""
    rows = written(spark, path, schema, base)
    return spark.createDataFrame([], schema) if rows is None else rows


def rebuilt_by_day(df: DataFrame, path: str, day_col: str = "dt") -> DataFrame:
    """Write ``df`` by day and return the table as it stands in ``path``, also without any rows."""
    write_by_day(df, path, day_col)
    return read_back(df.sparkSession, path, df.schema).select(*df.columns)


def upserted(df: DataFrame, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Put rows into the table in ``path``, which has one row per key, and return the table.

    Keys are dealt to buckets by hash; only buckets with a new row are read and replaced,
    so writing the same rows again changes nothing.  ``buckets`` must stay the same.
    """
    fresh = df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    before = read_back(df.sparkSession, path, fresh.schema)
    before = before.join(fresh.select("bucket").distinct(), "bucket", "left_semi").join(fresh.select(key), key, "left_anti")
    return rebuilt_by_day(fresh.unionByName(before), path, "bucket").drop("bucket")


def commit_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch=<id>``; a replay overwrites."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


# --- keyed tables as per-batch deltas, merged on read -------------------------
#
# A streaming job appends each micro-batch's changes under ``batch=<id>``
# (overwritten on replay).  The state as of a batch is the union of the deltas
# of earlier batches, reduced per key; reading ``batch < id`` makes a replayed
# batch see exactly what its first attempt saw.  No file is ever rewritten in
# place, and no batch copies the whole table.

def read_deltas(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All delta rows of a table (optionally only batches before ``before``)."""
    full = StructType([*schema.fields, StructField("batch", LongType())])
    rows = read_back(spark, f"{path}/batch=*", full, path)
    return rows if before is None else rows.where(F.col("batch") < F.lit(before))


def fold_deltas(spark: SparkSession, path: str, schema: StructType, batch_id: int, key: str, order: str) -> None:
    """Every ``FOLD_EVERY`` batches, store the latest row per key of all earlier ones under ``folded=<id>``.

    Call it before the batch writes.  It reads the fold before it and the deltas since, so
    its cost follows the size of the table, not the number of changes ever made.
    """
    if batch_id == 0 or batch_id % FOLD_EVERY:
        return
    rest = [c for c in schema.names if c != key]
    latest = read_folded(spark, path, schema, batch_id).groupBy(key).agg(F.max_by(F.struct(*rest), order).alias("row"))
    latest.select(key, "row.*").write.mode("overwrite").parquet(f"{path}/folded={batch_id}")


def read_folded(spark: SparkSession, path: str, schema: StructType, before: int) -> DataFrame:
    """Rows of batches before ``before``: the last fold and the deltas since, or all deltas where none was stored."""
    start = max(0, before - 1) // FOLD_EVERY * FOLD_EVERY
    folded = written(spark, f"{path}/folded={start}", schema) if start else None
    if folded is None:
        return read_deltas(spark, path, schema, before).drop("batch")
    recent = ",".join(str(batch) for batch in range(start, before))
    return folded.unionByName(read_back(spark, f"{path}/batch={{{recent}}}", schema, path).select(*schema.names))


# --- tables looked up by key ---------------------------------------------------
#
# Rows lie under the range of their key, then under their batch.  A batch reads the
# ranges that it has keys of, so its cost does not grow with the whole table.

def key_range(key: str) -> Column:
    return F.floor(F.col(key) / KEYS_IN_RANGE).cast("bigint")


def commit_keyed(df: DataFrame, path: str, key: str, batch_id: int) -> None:
    """Add a micro-batch's rows to a table looked up by a whole-number ``key``; a replay replaces its own."""
    placed = df.where(F.col(key).isNotNull()).withColumns({"keys": key_range(key), "batch": F.lit(batch_id).cast("long")})
    (placed.hint("rebalance", "keys").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("keys", "batch").parquet(path))


def read_keyed(spark: SparkSession, path: str, schema: StructType, wanted: DataFrame, key: str, before: int) -> DataFrame:
    """Rows that batches before ``before`` stored in the key ranges of the ``wanted`` rows."""
    ranges = [str(r["keys"]) for r in wanted.where(F.col(key).isNotNull()).select(key_range(key).alias("keys")).distinct().collect()]
    if not ranges:
        return spark.createDataFrame([], schema)
    placed = StructType([*schema.fields, StructField("keys", LongType()), StructField("batch", LongType())])
    rows = read_back(spark, f"{path}/keys={{{','.join(ranges)}}}", placed, path)
    return rows.where(F.col("batch") < before).select(*schema.names)
