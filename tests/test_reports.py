"""Reports and table jobs on small rows, and against the full wide table."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.operators import orders, reports, search
from retailflow.plans import streams, warehouse
from retailflow.sources.streams import broker_records
from tests.oracle import rows_of_spark


def test_device_differences(spark):
    rows = "dt string, mid string"
    stream = spark.createDataFrame([("d1", "a"), ("d1", "a"), ("d1", "b"), ("d2", "a"), ("d3", "x")], rows)
    backfill = spark.createDataFrame([("d1", "a"), ("d1", "b"), ("d2", "a"), ("d2", "A")], rows)
    assert set(map(tuple, reports.device_differences(stream, backfill).collect())) == {("d2", 1, 2, 1, 0), ("d3", 1, 0, 0, 1)}


def test_streamed_devices_are_in_the_backfill(spark, odd_dir):
    assert streams.dau_stream_merge_check(spark, odd_dir).where("extra_devices > 0").count() == 0


def test_facts_reduced_in_steps_equal_facts_reduced_at_once(spark):
    rows = [(None, 1, "a", 1), (None, 1, None, 2), ("d", 1, "c", 3), ("d", 1, "c", 3), ("d", 2, "x", 1), ("d", 2, "y", 4)]
    deltas = spark.createDataFrame(rows, "dt string, order_detail_id long, name string, batch_id long")
    want = {(None, 1, None, 2), ("d", 1, "c", 3), ("d", 2, "y", 4)}
    early = orders.current_facts(deltas.where("batch_id < 3"))
    for facts in (orders.current_facts(deltas), orders.current_facts(early.unionByName(deltas.where("batch_id >= 3")))):
        assert sorted(map(str, facts.collect())) == sorted(map(str, spark.createDataFrame(list(want), deltas.schema).collect()))


def test_broker_messages_get_the_record_columns(spark):
    messages = spark.sql("select 5L as offset, 2 as partition, timestamp'2024-03-01' as timestamp, cast('{}' as binary) as value")
    for schema in (schemas.APP_LOG, schemas.CHANGE_RECORD):
        row = broker_records(messages, schema).first()
        assert row.asDict().keys() == set(schema.names) and row["value"] == "{}"


def test_a_day_searched_alone_equals_the_day_in_the_full_table(spark, small_dir):
    wide = warehouse.order_wide_table(spark, small_dir)
    day, name, _ = (wide.where("dt is not null").groupBy("dt", "sku_name").count()
                    .orderBy(F.desc("count"), "dt", "sku_name").first())
    word = name.split()[0]
    whole = search.sale_detail(wide, day, word, 1, 5)
    assert whole.first()["total"] > 1
    assert rows_of_spark(warehouse.sale_detail(spark, small_dir, day, word, 1, 5)) == rows_of_spark(whole)
    assert (rows_of_spark(warehouse.buyer_breakdown(spark, small_dir, day, word))
            == rows_of_spark(search.buyer_breakdown(wide, day, word)))
