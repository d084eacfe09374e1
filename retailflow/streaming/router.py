"""Streaming routers for the two change-feed formats.

Each micro-batch sends the records not seen before to the output of their table
(``rows/topic=<topic>``) and those that do not decode to ``rejects``.  A record that
arrives long after newer ones is routed like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from retailflow import schemas
from retailflow.operators import cdc
from retailflow.sinks.tables import commit_batch, read_back
from retailflow.streaming.batches import CHANGE_KEY, each_batch_once, finished

ROUTED_ROWS = schemas.columns_schema("change_offset bigint, topic string, change_type string, commit_ts bigint, data string")
ROUTED_ELEMENTS = schemas.columns_schema("change_offset bigint, position int, topic string, data string")


def _route(records: DataFrame, out_path: str, checkpoint: str, routed: Callable[[DataFrame], DataFrame],
           available_now: bool) -> StreamingQuery:
    def write(new: DataFrame, batch_id: int) -> None:
        rows = routed(new).withColumn("batch", F.lit(batch_id).cast("long"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "batch").parquet(f"{out_path}/rows"))
        commit_batch(cdc.undecodable(new).select("change_offset", "received_at", "value"), f"{out_path}/rejects", batch_id)

    return each_batch_once(records, out_path, checkpoint, CHANGE_KEY, write, available_now)


def route_row_stream(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                     order_types: Sequence[str] = ("insert",)) -> StreamingQuery:
    """Route the one-row-per-message feed; of order changes only ``order_types`` are kept."""
    return _route(records, out_path, checkpoint, lambda new: cdc.route_row_changes(new, order_types=order_types),
                  available_now)


def route_batch_stream(records: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                       kept_types: Sequence[str] = ("INSERT",)) -> StreamingQuery:
    """Route the batched feed: one row per element of a message of a kept type."""
    return _route(records, out_path, checkpoint, lambda new: cdc.route_batch_changes(new, kept_types), available_now)


def read_routed(spark: SparkSession, out_path: str, schema: StructType) -> DataFrame:
    """Routed rows of all topics, from finished batches."""
    rows = read_back(spark, f"{out_path}/rows", StructType([*schema.fields, StructField("batch", LongType())]))
    return finished(rows, out_path).select(*schema.names)
