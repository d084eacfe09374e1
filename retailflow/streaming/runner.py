"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def state_partitions(spark) -> int:
    """Partitions of a new query's state store: one per core of the cluster.

    The count is fixed by the query's first checkpoint, so it is chosen from
    the cluster (``spark.default.parallelism``) rather than from the shuffle
    setting used by batch jobs, which adaptive execution coalesces anyway.
    """
    return max(1, int(spark.sparkContext.defaultParallelism))


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          interval: str = "5 seconds", path: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``available_now`` processes what is
    there and stops, otherwise it runs every ``interval``.

    A streaming query plans on its own copy of the session settings, so the
    state partition count set here applies to this query only.
    """
    spark = SparkSession.active()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions or state_partitions(spark)))
    try:
        w = writer.option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        return w.start(path) if path is not None else w.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def finish(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
