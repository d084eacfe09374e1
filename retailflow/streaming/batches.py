"""Micro-batches whose records count once and whose outputs appear together.

Brokers deliver records again, sometimes long after.  Instead of every offset seen, a
job stores runs of neighbouring offsets: a feed without gaps costs a row per batch and
million offsets.  A batch looks up only the ranges that its own offsets lie in.

A batch that writes several outputs marks itself as finished last.  Readers leave out
what an unfinished batch has written; its replay writes the same rows over them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retailflow import schemas
from retailflow.sinks.tables import commit_batch, commit_keyed, key_range, read_deltas, read_keyed
from retailflow.streaming.runner import start, state_partitions

CHANGE_KEY = ("change_offset",)
LOG_KEY = ("log_partition", "log_offset")
MARKER = schemas.columns_schema("id bigint")
TEXT_IN_PARTITION = 64_000_000  # bytes


def runs_schema(key: Sequence[str]) -> StructType:
    return schemas.columns_schema(", ".join(f"{name} bigint" for name in (*key[:-1], "first", "last")))


def dealt(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Raw records dealt by ``key`` to as many partitions as their text needs, so that a large batch has no large ones.

    The partition count of a streaming query is fixed by its first checkpoint and would not follow the batch.
    """
    size = records.agg(F.sum(F.octet_length("value").cast("long"))).first()[0] or 0
    return records.repartition(max(state_partitions(records.sparkSession), -(-size // TEXT_IN_PARTITION)), *key)


def unseen(records: DataFrame, path: str, key: Sequence[str], batch_id: int) -> DataFrame:
    """One record per ``key`` (partition columns, then the offset), without those of earlier batches."""
    runs = read_keyed(records.sparkSession, path, runs_schema(key), records, key[-1], batch_id)
    # Keys of the same type on both sides, or the join would shuffle the records again.
    parts = [F.col(name).cast(records.schema[name].dataType).alias(name) for name in key[:-1]]
    seen = runs.select(*parts, F.explode(F.sequence("first", "last")).alias(key[-1]))
    # A few runs may stand for very many offsets, so their stored size must not lead to a broadcast.
    return records.dropDuplicates(list(key)).join(seen.hint("merge"), list(key), "left_anti")


def remember(records: DataFrame, path: str, key: Sequence[str], batch_id: int) -> None:
    """Store the offsets of new records as runs, which end where a range of offsets ends."""
    *parts, offset = key
    group = [*parts, "range"]
    placed = records.select(*[F.col(p).cast("bigint").alias(p) for p in parts], offset, key_range(offset).alias("range"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(offset))
    runs = placed.withColumn("run", F.col(offset) - place).groupBy(*group, "run").agg(
        F.min(offset).alias("first"), F.max(offset).alias("last"))
    commit_keyed(runs.select(*parts, "first", "last"), path, "first", batch_id)


def each_batch_once(records: DataFrame, out_path: str, checkpoint: str, key: Sequence[str],
                    write: Callable[[DataFrame, int], None], available_now: bool = True) -> StreamingQuery:
    """Start a job that calls ``write`` with the new records of each micro-batch and its id.

    ``write`` must put its rows under the batch id, so that a replay replaces them.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = unseen(dealt(batch, key), f"{out_path}/seen", key, batch_id).persist()
        try:
            write(new, batch_id)
            remember(new, f"{out_path}/seen", key, batch_id)
            commit_batch(batch.sparkSession.range(1), f"{out_path}/finished", batch_id)
        finally:
            new.unpersist()

    return start(records.writeStream.foreachBatch(handle), checkpoint, available_now)


def finished(rows: DataFrame, out_path: str) -> DataFrame:
    """The rows, which have their ``batch``, of batches that wrote all their outputs."""
    done = read_deltas(rows.sparkSession, f"{out_path}/finished", MARKER).select("batch").distinct()
    return rows.join(done, "batch", "left_semi")
