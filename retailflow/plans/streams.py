"""Streaming jobs run over the stored feeds, each returning the table it keeps.

Every job reads its feed as a stream (the stored records stand in for the
broker topic), runs to the end of the available data with its own checkpoint
in a fresh run folder under the checkpoint root, and reads back what its
sinks committed.  Calling a job's streaming functions with
``available_now=False`` runs the same plan continuously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retailflow import schemas
from retailflow.operators import dimensions, reports
from retailflow.plans import logs as log_plans
from retailflow.session import run_folder, use_utc
from retailflow.sources.streams import change_stream, table_glob, app_log_stream
from retailflow.streaming import logs as log_streams
from retailflow.streaming import router, status, wide
from retailflow.streaming.runner import finish
from retailflow.streaming.warehouse import Warehouse, warehouse_stream


def route_row_changes(spark: SparkSession, base_dir: str, order_types: Sequence[str] = ("insert",)) -> DataFrame:
    """Route the row feed to per-topic outputs; returns the committed rows."""
    use_utc(spark)
    run = run_folder(spark, "route_row_changes")
    finish(router.route_row_stream(change_stream(spark, table_glob(base_dir, "row_changes")), run, f"{run}/_checkpoint",
                                   order_types=order_types))
    return router.read_routed(spark, run, router.ROUTED_ROWS)


def route_batch_changes(spark: SparkSession, base_dir: str, kept_types: Sequence[str] = ("INSERT",)) -> DataFrame:
    """Route the batched feed, one row per element; returns the committed rows."""
    use_utc(spark)
    run = run_folder(spark, "route_batch_changes")
    finish(router.route_batch_stream(change_stream(spark, table_glob(base_dir, "batch_changes")), run, f"{run}/_checkpoint",
                                     kept_types=kept_types))
    return router.read_routed(spark, run, router.ROUTED_ELEMENTS)


def split_and_archive_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive and split the app log; returns the archive's rows."""
    use_utc(spark)
    run = run_folder(spark, "split_and_archive_logs")
    finish(log_streams.split_and_archive(app_log_stream(spark, table_glob(base_dir, "app_log")), run,
                                         f"{run}/_checkpoint"))
    return log_streams.read_archive(spark, run)


def event_log_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming event tables of the app log; returns the page views, displays, actions and errors."""
    use_utc(spark)
    run = run_folder(spark, "event_log_stream_load")
    finish(log_streams.event_stream(app_log_stream(spark, table_glob(base_dir, "app_log")), f"{run}/events",
                                    f"{run}/_checkpoint"))
    return log_streams.read_events(spark, f"{run}/events")


def dau_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming daily active devices; returns the merged day-partitioned table."""
    use_utc(spark)
    run = run_folder(spark, "dau_stream_load")
    finish(log_streams.dau_stream(app_log_stream(spark, table_glob(base_dir, "app_log")), run, f"{run}/_checkpoint"))
    return log_streams.read_dau(spark, run)


def dau_stream_merge_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which the streamed daily active device table and its backfill hold different devices."""
    return reports.device_differences(dau_stream_load(spark, base_dir), log_plans.dau_info(spark, base_dir))


def order_status_stat_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming orders and revenue per day and order status; returns the totals as they stand."""
    use_utc(spark)
    run = run_folder(spark, "order_status_stat")
    finish(status.status_stream(change_stream(spark, table_glob(base_dir, "row_changes")), run, f"{run}/_checkpoint"))
    return status.read_status_totals(spark, run)


def run_warehouse(spark: SparkSession, base_dir: str, parts=("orders", "lines"), name: str = "warehouse",
                  **options) -> Warehouse:
    """Run the change-feed warehouse job over the stored row feed; ``options`` go to ``warehouse_stream``."""
    use_utc(spark)
    run = run_folder(spark, name)
    q, wh = warehouse_stream(spark, change_stream(spark, table_glob(base_dir, "row_changes")), run,
                             f"{run}/_checkpoint", parts, **options)
    finish(q)
    return wh


def _dimension_load(spark: SparkSession, base_dir: str, table: str, apply_deletes: bool) -> DataFrame:
    needed = ["base_trademark", "base_category3", "spu_info", table] if table == "sku_info" else [table]
    return run_warehouse(spark, base_dir, parts=(), name=f"{table}_load", tables=needed,
                         apply_deletes=apply_deletes).dimension(table)


def province_dimension_load(spark: SparkSession, base_dir: str, apply_deletes: bool = False) -> DataFrame:
    """Current-state provinces kept from the feed."""
    return _dimension_load(spark, base_dir, "base_province", apply_deletes)


def user_dimension_load(spark: SparkSession, base_dir: str, as_of=dimensions.DEFAULT_AS_OF,
                        apply_deletes: bool = False) -> DataFrame:
    """Current-state users kept from the feed, with age band and gender label."""
    return dimensions.user_profile(_dimension_load(spark, base_dir, "user_info", apply_deletes), as_of)


def trademark_dimension_load(spark: SparkSession, base_dir: str, apply_deletes: bool = False) -> DataFrame:
    """Current-state brands kept from the feed."""
    return _dimension_load(spark, base_dir, "base_trademark", apply_deletes)


def category3_dimension_load(spark: SparkSession, base_dir: str, apply_deletes: bool = False) -> DataFrame:
    """Current-state level-3 categories kept from the feed."""
    return _dimension_load(spark, base_dir, "base_category3", apply_deletes)


def spu_dimension_load(spark: SparkSession, base_dir: str, apply_deletes: bool = False) -> DataFrame:
    """Current-state product families kept from the feed."""
    return _dimension_load(spark, base_dir, "spu_info", apply_deletes)


def sku_dimension_load(spark: SparkSession, base_dir: str, apply_deletes: bool = False) -> DataFrame:
    """Current-state SKUs kept from the feed, named as of each change."""
    return _dimension_load(spark, base_dir, "sku_info", apply_deletes).select(
        "id", "spu_id", "tm_id", "category3_id", "price", "sku_name", "create_time", "tm_name", "category3_name",
        "spu_name")


def order_info_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming order job; returns the stored enriched orders, one per id."""
    wh = run_warehouse(spark, base_dir, parts=("orders",), name="order_info_stream")
    return wh.stored_orders().select(*schemas.ENRICHED_ORDER_COLUMNS)


def order_detail_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming order-line job; returns the stored enriched lines, one per id."""
    wh = run_warehouse(spark, base_dir, parts=("lines",), name="order_detail_stream")
    return wh.stored_lines().select(*schemas.ENRICHED_LINE_COLUMNS)


def _wide(spark: SparkSession, base_dir: str, tolerance: int, name: str) -> tuple[str, str]:
    wh = run_warehouse(spark, base_dir, name=name)
    out = f"{wh.root}/wide"
    finish(wide.wide_stream(spark, wh.path("topics"), out, f"{out}/_checkpoint", tolerance))
    return wh.root, out


def order_wide_stream_load(spark: SparkSession, base_dir: str, tolerance: int = wide.JOIN_TOLERANCE_SECONDS) -> DataFrame:
    """Streaming wide table of lines that arrive within ``tolerance`` seconds of their order; returns the fact rows."""
    _, out = _wide(spark, base_dir, tolerance, "order_wide_stream")
    return wide.read_wide(spark, out)


def order_wide_buffered_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming wide table where either side waits up to 600 seconds."""
    _, out = _wide(spark, base_dir, wide.STATE_TTL_SECONDS, "order_wide_buffered")
    return wide.read_wide(spark, out)


def brand_stat_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming brand revenue in 5-second windows; returns the series."""
    _, out = _wide(spark, base_dir, wide.JOIN_TOLERANCE_SECONDS, "brand_stat_stream")
    finish(wide.brand_stat_stream(spark, f"{out}/topics", out, f"{out}/_brand_checkpoint"))
    return wide.read_brand_stat(spark, out)
