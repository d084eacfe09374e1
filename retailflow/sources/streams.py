"""Streaming sources.

Production reads the broker (Kafka) topics; the same jobs also read the
archived records of a topic as a file stream, which is how they are tested and
how a backfill replays a period.  Either way the stream has the declared raw
record schema, so downstream code is identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow import schemas


def table_glob(base_dir: str, name: str) -> str:
    """A path pattern matching a stored table whether it is one file or a folder
    of files (a stream source needs a folder or a pattern)."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records stored as Parquet files under ``path``, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# The broker's column behind each column of the raw record schemas.
BROKER_COLUMNS = {"log_offset": "offset", "log_partition": "partition", "change_offset": "offset",
                  "received_at": "timestamp", "value": "value"}


def broker_records(messages: DataFrame, schema: StructType) -> DataFrame:
    """Broker messages in the columns of a raw record schema."""
    return messages.select(*[F.col(BROKER_COLUMNS[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def kafka_stream(spark: SparkSession, servers: str, topic: str, schema: StructType, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A broker topic as a stream with the columns of ``schema`` (``APP_LOG`` or ``CHANGE_RECORD``).

    Needs the Kafka connector on the cluster; offsets resume from the query's
    checkpoint, falling back to ``starting_offsets`` on the first run.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return broker_records(reader.load(), schema)


def app_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """App log records as a stream."""
    return file_stream(spark, path, schemas.APP_LOG, max_files_per_trigger)


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change-feed records (either format) as a stream."""
    return file_stream(spark, path, schemas.CHANGE_RECORD, max_files_per_trigger)
