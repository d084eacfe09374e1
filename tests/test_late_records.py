"""Late records, strict JSON, and amounts that do not fit."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailflow.functions.parse import with_json
from retailflow.operators import cdc, logs, reports
from retailflow.operators.orders import allocate_payment, province_lookup
from retailflow.streaming import router
from retailflow.streaming.runner import finish

NOON = dt.datetime(2024, 3, 5, 12)
FEED = "change_offset long, received_at timestamp, value string"


def brand_change(offset: int, at: dt.datetime) -> tuple:
    """A made-up insert of a brand."""
    return offset, at, json.dumps({"database": "shop", "table": "base_trademark", "type": "insert", "ts": 1,
                                   "data": {"id": offset, "tm_name": "b"}})


def test_records_that_arrive_late_are_routed_once(spark, tmp_path):
    feed, out, state = (str(tmp_path / name) for name in ("feed", "out", "state"))
    batches = [[brand_change(1, NOON)], [brand_change(2, NOON - dt.timedelta(hours=2)), brand_change(1, NOON)],
               [brand_change(3, NOON - dt.timedelta(days=2)), brand_change(2, NOON - dt.timedelta(hours=2))]]
    for rows in batches:
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(feed)
        finish(router.route_row_stream(spark.readStream.schema(FEED).parquet(feed), out, state))
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/rows").select("change_offset").collect()) == [1, 2, 3]


@pytest.mark.parametrize("text,whole", [
    ('{"a":1}', True), ("{}", True), ('{"a":1} x', False), ("{'a':1}", False), ('{"a":1},{"a":2}', False),
    ("[1]", False), ("5", False), ("null", False), ("", False), (None, False), ('{"a":', False)])
def test_only_one_whole_object_counts(spark, text, whole):
    rows = with_json(spark.createDataFrame([(text,)], "value string"), StructType().add("a", "string"), "found")
    assert rows.select(F.col("found").isNotNull()).first()[0] is whole


def test_table_and_data_must_have_their_json_types(spark):
    rest = ('"type":"insert","table":"user_info"', '"data":{"id":5}')
    values = ["{%s,%s}" % rest, '{"type":"insert","table":5,%s}' % rest[1], '{"type":"insert","table":{},%s}' % rest[1],
              '{%s,"data":"{\\"id\\":5}"}' % rest[0], '{%s,"data":{}}' % rest[0], '{%s,"data":[{"id":5}]}' % rest[0]]
    records = spark.createDataFrame([(k, NOON, v) for k, v in enumerate(values)], FEED)
    found = cdc.decode_envelopes(records).orderBy("change_offset").collect()
    assert [r["decodable"] for r in found] == [True, False, False, True, True, True]
    assert [r["change_offset"] for r in cdc.route_row_changes(records).collect()] == [0]


def test_a_member_of_another_type_leaves_a_start_line_a_start(spark):
    lines = spark.createDataFrame([('{"common":"x","start":{},"ts":1}',), ('{"start":{}} x',)], "value string")
    assert [r[0] for r in logs.classify_lines(lines).select("kind").collect()] == ["start", "reject"]


def test_headline_shows_revenue_of_undated_orders(spark):
    day = spark.createDataFrame([(NOON.date(), 3)], "dt date, n long")
    revenue = spark.createDataFrame([(None, 7), (NOON.date(), 5)], "dt date, order_amount long")
    rows = reports.headline_totals(day.withColumnRenamed("n", "dau"), day.withColumnRenamed("n", "new_mid"), revenue)
    assert {(r["dt"], r["id"]): int(r["value"]) for r in rows.collect()} == {
        (None, "dau"): 0, (None, "new_mid"): 0, (None, "order_amount"): 7,
        (NOON.date(), "dau"): 3, (NOON.date(), "new_mid"): 3, (NOON.date(), "order_amount"): 5}


def test_an_absurd_quantity_spares_other_lines(spark):
    # Quantities made up for the test: a barcode, and the largest that the column holds.
    paid, most = "99999999999999.99", 999_999_999_999_999_999
    rows = [(1, 1, "99.00", 9_000_000_000_000_000, "10.00", "500000.00"), (2, 2, "5.00", 2, "10.00", "9.00"),
            (3, 3, "99999999.99", most, "0.01", paid), (3, 4, "99999999.99", most, "0.01", paid), (3, 5, "0.00", 1, "0.01", paid),
            (4, 6, "99999999.99", -most, "-0.01", paid), (4, 7, "0.01", 1, "-0.01", "1.00")]
    lines = spark.createDataFrame(
        rows, "order_id long, order_detail_id long, price string, sku_num long, total string, paid string")
    wide = lines.select("order_id", "order_detail_id", F.col("price").cast("decimal(10,2)").alias("sku_price"), "sku_num",
                        F.col("total").cast("decimal(16,2)").alias("original_total_amount"),
                        F.col("paid").cast("decimal(16,2)").alias("final_total_amount"))
    shares = {r["order_detail_id"]: r["final_detail_amount"] for r in allocate_payment(wide).collect()}
    assert [k for k, share in shares.items() if share is None] == [1, 3, 4, 6]
    assert [float(shares[k]) for k in (2, 5, 7)] == [9, 0, -1]


def test_a_named_province_beats_one_without_a_name(spark):
    rows = spark.createDataFrame([(1, None, "0", "a"), (1, "Beijing", "2", "b"), (1, "Wuhan", "1", "c"), (2, None, "3", "d")],
                                 "id long, name string, area_code string, iso_code string")
    found = {tuple(r) for r in province_lookup(rows).collect()}
    assert found == {(1, "Beijing", "2", "b"), (2, None, "3", "d")}
