"""Edge cases of the operators on small rows built here (all made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailflow.operators import cdc, dimensions, logs, orders, reports
from retailflow.functions.text import highlight, keyword_tokens, matches_keyword

LINE_SCHEMA = ("order_id bigint, order_detail_id bigint, sku_price decimal(10,2), sku_num bigint, "
               "original_total_amount decimal(16,2), final_total_amount decimal(16,2)")


def _alloc(spark, lines, total, paid):
    rows = [(1, i + 1, Decimal(v), 1, Decimal(total), Decimal(paid)) for i, v in enumerate(lines)]
    out = orders.allocate_payment(spark.createDataFrame(rows, LINE_SCHEMA)).orderBy("order_detail_id")
    return [r.final_detail_amount for r in out.collect()]


@pytest.mark.parametrize("lines,total,paid,want", [
    (["10", "10", "10"], "30", "10.00", ["3.33", "3.33", "3.34"]),
    (["10", "10", "10"], "30", "20.00", ["6.67", "6.67", "6.66"]),
    (["10", "10"], "30", "10.00", ["3.33", "3.33"]),
    (["1", "1"], "2", "1.01", ["0.51", "0.50"]),
    (["0.10", "0.10", "0.10"], "0.30", "0.10", ["0.03", "0.03", "0.04"]),
    (["10", "0"], "10", "9.00", ["9.00", "0.00"]),
    (["0", "0"], "0", "5.00", ["5.00", "0.00"]),
    (["19197"], "19197", "16424.00", ["16424.00"]),
])
def test_allocation_cases(spark, lines, total, paid, want):
    assert _alloc(spark, lines, total, paid) == [Decimal(w) for w in want]


def test_allocation_null_totals_give_null(spark):
    rows = [(1, 1, Decimal("5"), 1, None, Decimal("5"))]
    out = orders.allocate_payment(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert out[0].final_detail_amount is None


def test_start_log_classification(spark):
    # Made-up log lines: start as {}, null, absent, a cut-off line, quoted ts.
    values = [
        '{"common":{"mid":"m1"},"start":{},"ts":1704103200000}',
        '{"common":{"mid":"m1"},"start":null,"ts":1704103200000}',
        '{"common":{"mid":"m1"},"page":{},"ts":1704103200000}',
        '{"common":{"mid":"m1"},"start":{"entry":"x"',
        '{"common":{"mid":"m2"},"start":{"entry":"x"},"ts":"1704103200000"}',
    ]
    df = spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)],
                               "log_partition int, log_offset bigint, received_at timestamp, value string")
    kinds = [r.kind for r in logs.split_logs(df).orderBy("log_offset").collect()]
    assert kinds == ["start", "event", "event", "reject", "start"]
    valid = logs.valid_start_logs(df).orderBy("log_offset").collect()
    assert [(r.mid, r.ts, r.hr) for r in valid] == [("m1", 1704103200000, "10"), ("m2", 1704103200000, "10")]


def test_start_lines_are_found_however_their_key_is_written(spark):
    # Made-up lines: an escaped key, the word as a value only, and no mention of it.
    values = [r'{"common":{"mid":"m1"},"\u0073tart":{},"ts":1}', '{"common":{"mid":"start"},"ts":2}',
              '{"common":{"mid":"m3"},"ts":3}']
    df = spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)],
                               "log_partition int, log_offset bigint, received_at timestamp, value string")
    assert [r.mid for r in logs.valid_start_logs(df).collect()] == ["m1"]


def test_first_start_hour_per_day(spark):
    # One device at 09:00, 17:00 and 00:00 the next day.
    base = dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc)
    times = [base, base + dt.timedelta(hours=8), base + dt.timedelta(hours=15)]
    values = [f'{{"common":{{"mid":"m1"}},"start":{{}},"ts":{int(t.timestamp() * 1000)}}}' for t in times]
    df = spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)],
                               "log_partition int, log_offset bigint, received_at timestamp, value string")
    hourly = reports.dau_hourly(logs.valid_start_logs(df)).orderBy("dt").collect()
    assert [(r.dt, r.hr, r.dau) for r in hourly] == [(dt.date(2024, 1, 1), "09", 1), (dt.date(2024, 1, 2), "00", 1)]


def _records(spark, values):
    return spark.createDataFrame([(i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)],
                                 "change_offset bigint, received_at timestamp, value string")


def test_row_routing_rules(spark):
    # Made-up change records.
    values = [
        '{"table":"order_info","type":"update","data":{"id":1}}',
        '{"table":"user_info","type":"update","data":{"id":2}}',
        '{"table":"cart_info","type":"insert","data":{"id":3}}',
        '{"table":"user_info","type":"insert","data":{}}',
        '{"table":"order_info","type":"INSERT","data":{"id":4}}',
        '{"table":"order_info","type":"insert","data":{"id":"5"}}',
        '{"table":"base_province","type":"delete","data":{"id":6}}',
        '{"table":"base_province"',
    ]
    routed = cdc.route_row_changes(_records(spark, values)).orderBy("change_offset").collect()
    assert [(r.change_offset, r.topic) for r in routed] == [(1, "ods_user_info"), (5, "ods_order_info"),
                                                             (6, "ods_base_province")]
    rejects = cdc.envelope_rejects(_records(spark, values), "row_changes").collect()
    assert [r.change_offset for r in rejects] == [7]


def test_batch_routing_rules(spark):
    values = [
        '{"table":"base_trademark","type":"INSERT","data":[{"tm_id":"1","tm_name":"a_b"},{"tm_id":"2","tm_name":"c"}]}',
        '{"table":"base_trademark","type":"UPDATE","data":[{"tm_id":"1","tm_name":"z"}]}',
        '{"table":"base_trademark","type":"ALTER","data":null}',
    ]
    rows = cdc.route_batch_changes(_records(spark, values)).orderBy("position").collect()
    assert [(r.change_offset, r.position, r.topic) for r in rows] == [(0, 0, "ods_base_trademark"),
                                                                       (0, 1, "ods_base_trademark")]
    typed = cdc.decode_table_rows(cdc.route_batch_changes(_records(spark, values)), "base_trademark").orderBy("id").collect()
    assert [(r.id, r.tm_name) for r in typed] == [(1, "a_b"), (2, "c")]


def test_quoted_and_numeric_ids_decode(spark):
    values = ['{"table":"spu_info","type":"insert","data":{"id":"7","spu_name":"a"}}',
              '{"table":"spu_info","type":"insert","data":{"id":7,"spu_name":"b"}}',
              '{"table":"spu_info","type":"insert","data":{"id":"x7","spu_name":"c"}}']
    typed = cdc.decode_table_rows(cdc.route_row_changes(_records(spark, values)), "spu_info").orderBy("change_offset").collect()
    assert [(r.id, r.ok) for r in typed] == [(7, True), (7, True), (None, False)]


def test_current_state_is_idempotent_and_honours_deletes(spark):
    rows = [(1, "a", 10, "insert"), (1, "b", 20, "update"), (2, "c", 30, "insert"), (2, "c", 40, "delete")]
    df = spark.createDataFrame(rows, "id bigint, name string, change_offset bigint, change_type string")
    once = dimensions.current_state(df, "id", ["name"])
    twice = dimensions.current_state(df.unionByName(df), "id", ["name"])
    assert sorted(once.select("id", "name").collect()) == sorted(twice.select("id", "name").collect())
    assert sorted((r.id, r.name) for r in once.collect()) == [(1, "b"), (2, "c")]
    kept = dimensions.current_state(df, "id", ["name"], apply_deletes=True).collect()
    assert [(r.id, r.name) for r in kept] == [(1, "b")]


def test_age_bands_and_gender_labels(spark):
    rows = [(1, dt.date(2004, 1, 7), "M"), (2, dt.date(2004, 1, 6), "m"), (3, dt.date(1993, 1, 9), None),
            (4, dt.date(1993, 1, 8), "F"), (5, None, "U")]
    users = spark.createDataFrame(rows, "id bigint, birthday date, gender string").withColumn("user_level", F.lit("1"))
    got = dimensions.user_profile(users, dt.date(2024, 1, 1)).orderBy("id").collect()
    assert [(r.age_group, r.gender_name) for r in got] == [
        ("under_20", "male"), ("20_to_30", "female"), ("20_to_30", "female"), ("over_30", "female"), (None, "female")]


def test_calendar_parts(spark):
    cal = dimensions.calendar(spark.createDataFrame([(2019,)], "year int"))
    row = cal.where("date_id = 20191231").collect()[0]
    assert (row.week_id, row.week_day, row.year, row.is_workday) == (1, 3, 2019, 1)
    assert cal.count() == 365


def test_holiday_overlap_takes_lowest_id(spark):
    rows = [(2024, 5, 20240101, 20240103), (2024, 3, 20240102, 20240105), (2024, 9, 20240201, None)]
    tagged = dimensions.tag_holidays(spark.createDataFrame(rows, "year_id int, holiday_id int, start_date_id int, end_date_id int"))
    got = {r.date_id: r.holiday_id for r in tagged.where("date_id <= 20240106 or date_id = 20240201").collect()}
    assert got == {20240101: 5, 20240102: 3, 20240103: 3, 20240104: 3, 20240105: 3, 20240106: 0, 20240201: 0}


def test_spu_name_cut(spark):
    rows = [(1, "Aaa nm"), (1, "Abcdefgh ij kl"), (2, "Abcdefghij"), (3, None), (4, "Abcdefg\tx y")]
    got = {r.spu_id: r.spu_name for r in dimensions.spu_from_skus(
        spark.createDataFrame(rows, "spu_id bigint, sku_name string").withColumn("category3_id", F.lit(1))
        .withColumn("tm_id", F.lit(1))).collect()}
    assert got == {1: "Abcdefgh ", 2: "", 3: None, 4: "Abcdefg\tx "}


def test_first_order_flags_laws(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 7, t), (2, 7, t), (3, 7, None), (4, None, t), (5, 8, None), (6, 8, None)]
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, create_time timestamp")
    got = {r.id: r.if_first_order for r in orders.flag_first_orders(df).collect()}
    assert got == {1: "1", 2: "0", 3: "0", 4: "0", 5: "1", 6: "0"}


def test_tokens_and_highlight(spark):
    assert keyword_tokens("  PRO-max 手机 ") == ["pro", "max", "手", "机"]
    df = spark.createDataFrame([("Nova Pro max",), ("Prologue",), ("新手机 Pro",), (None,)], "name string")
    out = df.select(matches_keyword(F.col("name"), "pro").alias("m"), highlight(F.col("name"), "pro 机").alias("h")).collect()
    assert [r.m for r in out] == [True, False, True, False]
    assert out[0].h == "Nova <em>Pro</em> max"
    assert out[1].h == "Prologue"
    assert out[2].h == "新手<em>机</em> <em>Pro</em>"


def test_arrival_pairing_is_strict(spark):
    t = dt.datetime(2024, 1, 1, 12)
    headers = spark.createDataFrame([(1, t)], "id bigint, received_at timestamp")
    lines = spark.createDataFrame([(10, 1, t - dt.timedelta(seconds=15)), (11, 1, t + dt.timedelta(seconds=19)),
                                   (12, 1, t + dt.timedelta(seconds=20))],
                                  "id bigint, order_id bigint, received_at timestamp")
    got = sorted(r.order_detail_id for r in orders.pair_by_arrival(headers, lines, 20).collect())
    assert got == [10, 11]
