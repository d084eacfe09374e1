"""Streaming jobs agree with their batch forms and survive a restart.

Inputs are the small stored feeds cut by the tests into several files in
arrival order, so the streams run several micro-batches.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from retailflow.operators import cdc
from retailflow.plans import logs as log_plans
from retailflow.sources.streams import app_log_stream, change_stream
from retailflow.sources.tables import app_log, row_changes
from retailflow.streaming import logs as log_streams
from retailflow.streaming import router, wide
from retailflow.streaming.runner import finish


def _cut_by_day(df, folder, days=None):
    """Write records as one file per arrival day; ``days`` picks a slice of
    the sorted arrival days."""
    stamped = df.withColumn("_d", F.to_date("received_at"))
    all_days = sorted(r._d for r in stamped.select("_d").distinct().collect())
    chosen = all_days[days] if days is not None else all_days
    for d in chosen:
        stamped.where(F.col("_d") == d).drop("_d").coalesce(1).write.parquet(os.path.join(folder, f"day={d}"))
    return all_days


def test_dau_stream_matches_backfill(spark, small_dir):
    work = tempfile.mkdtemp(prefix="dau-")
    src = os.path.join(work, "in")
    _cut_by_day(app_log(spark, small_dir), src, None)
    out = os.path.join(work, "out")
    finish(log_streams.dau_stream(app_log_stream(spark, src + "/*", max_files_per_trigger=2), out,
                                  os.path.join(work, "ck")))
    got = {(r.dt, r.mid) for r in log_streams.read_dau(spark, out).collect()}
    want = {(r.dt, r.mid) for r in log_plans.dau_info(spark, small_dir).collect()}
    assert got <= want
    assert len(got) >= 0.95 * len(want)


def test_router_restart_gives_same_rows(spark, small_dir):
    work = tempfile.mkdtemp(prefix="route-")
    live = os.path.join(work, "live")
    feed = row_changes(spark, small_dir)
    days = _cut_by_day(feed, live, slice(0, 7))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    finish(router.route_row_stream(change_stream(spark, live + "/*"), out, ck))
    # The job stops; more records arrive; it resumes from its checkpoint.
    _cut_by_day(feed, live, slice(7, None))
    finish(router.route_row_stream(change_stream(spark, live + "/*"), out, ck))
    got = spark.read.parquet(f"{out}/rows").select("change_offset", "topic", "change_type", "data")
    want = cdc.route_row_changes(row_changes(spark, small_dir)).select(
        "change_offset", "topic", "change_type", "data").distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert len(days) > 1


def test_allocation_goes_on_from_stored_lines(spark):
    columns = ("order_id long, order_detail_id long, sku_price decimal(10,2), sku_num long, "
               "original_total_amount decimal(16,2), final_total_amount decimal(16,2)")
    third, paid = Decimal("10.00"), Decimal("20.00")

    def lines(*ids):
        return spark.createDataFrame([(1, k, third, 1, Decimal("30.00"), paid) for k in ids], columns)

    none = lines().selectExpr("*", "cast(null as decimal(16,2)) final_detail_amount", "0L batch")
    stored = wide.allocate_new_lines(lines(7, 7), none, 0)
    stored = stored.unionByName(wide.allocate_new_lines(lines(9, 7), stored, 1))
    last = wide.allocate_new_lines(lines(3, 9), stored, 2)
    assert [(r["order_detail_id"], r["final_detail_amount"]) for r in last.collect()] == [(3, Decimal("6.66"))]
    # A replay of the second batch ignores its own stored rows.
    again = wide.allocate_new_lines(lines(9, 7), stored.unionByName(last), 1).collect()
    assert [(r["order_detail_id"], r["final_detail_amount"]) for r in again] == [(9, Decimal("6.67"))]
