"""Batch readers for the stored tables and the raw feeds.

Only the requested columns are selected, so Parquet scans prune everything
else; timestamps are normalised to session-zone ``timestamp`` so they work
with watermarks and epoch conversions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from retailflow.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table (``<base_dir>/<name>.parquet``)."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    for c in ntz:
        df = df.withColumn(c, F.col(c).cast("timestamp"))
    return df


def app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw app log broker records."""
    return read_table(spark, base_dir, "app_log", ["log_partition", "log_offset", "received_at", "value"])


def row_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row-per-message change feed."""
    return read_table(spark, base_dir, "row_changes", ["change_offset", "received_at", "value"])


def batch_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batched change feed."""
    return read_table(spark, base_dir, "batch_changes", ["change_offset", "received_at", "value"])
