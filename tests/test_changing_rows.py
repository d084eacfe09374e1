"""Copies, history and totals of rows that change, and what event lines hold; all records are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from retailflow.operators import events, identities, replica
from retailflow.plans import replica as replica_plans
from retailflow.plans import streams
from retailflow.sources.tables import row_changes
from retailflow.streaming import status
from retailflow.streaming.runner import finish

NOON = dt.datetime(2024, 3, 5, 12)
FEED = "change_offset long, received_at timestamp, value string"
LOG = "log_partition int, log_offset long, received_at timestamp, value string"


def change(offset: int, table: str, kind: str, ts, **data) -> tuple:
    return offset, NOON, json.dumps({"database": "shop", "table": table, "type": kind, "ts": ts, "data": data})


BRAND = "base_trademark"
CHANGES = [
    change(1, BRAND, "insert", 100, tm_id="7", tm_name="Old"), change(2, BRAND, "update", 300, tm_id=7, tm_name="New"),
    change(3, BRAND, "update", 200, tm_id=7, tm_name="Late"), change(4, BRAND, "update", 200, tm_id=7, tm_name="Later"),
    change(5, "cart_info", "insert", 50, id=1), change(6, "cart_info", "delete", 60, id=1),
    change(7, "cart_info", "update", 55, id=1), change(8, BRAND, "delete", 400, tm_id=8),
    change(9, BRAND, "insert", 390, tm_id=8, tm_name="Gone"), change(10, BRAND, "insert", 1, tm_id="x"),
    change(11, BRAND, "bootstrap-start", 1), (12, NOON, "{cut"), change(2, BRAND, "update", 300, tm_id=7, tm_name="New")]


def test_copies_do_not_depend_on_order_or_runs(spark, tmp_path):
    draw = random.Random(1)
    for attempt in range(3):
        rows, root = draw.sample(CHANGES, len(CHANGES)), f"{tmp_path}/{attempt}"
        cut = [0, 5, 9, len(rows)] if attempt else [0, len(rows)]
        for run, (first, end) in enumerate(zip(cut, cut[1:])):
            for _ in range(2):  # a run that is repeated changes nothing
                kept = replica_plans.fold_changes(spark, spark.createDataFrame(rows[first:end], FEED), root, run)
        found = {(r["table_name"], r["row_id"]): r for r in kept.where("not deleted").collect()}
        assert set(found) == {(BRAND, 7)}
        assert (found[BRAND, 7]["change_offset"], json.loads(found[BRAND, 7]["data"])["tm_name"]) == (2, "New")
        rejects = spark.read.parquet(f"{root}/quarantine")
        assert {r[0] for r in rejects.select("change_offset").collect()} == {10, 12}


def test_versions_follow_commit_times(spark):
    changes, _ = replica.table_changes(spark.createDataFrame(CHANGES, FEED))
    versions = replica.row_versions(changes.where(F.col("table_name") == BRAND))
    found = sorted((r[0], r[1], r[2], json.loads(r[3])["tm_name"]) for r in versions.select(
        "row_id", F.unix_seconds("valid_from"), F.coalesce(F.unix_seconds("valid_to"), F.lit(-1)), "data").collect())
    assert found == [(7, 100, 200, "Old"), (7, 200, 300, "Later"), (7, 300, -1, "New"), (8, 390, 400, "Gone")]
    facts = spark.createDataFrame([(k, k, 7) for k in (99, 100, 299, 300, 999)] + [(1, 400, 8)], "id long, at long, brand long")
    named = versions.select(F.col("row_id").alias("version_of"), "valid_from", "valid_to", F.get_json_object("data", "$.tm_name").alias("name"))
    joined = replica.valid_at(facts, named, F.col("brand"), F.timestamp_seconds("at"))
    assert {r["id"]: r["name"] for r in joined.collect()} == {99: None, 100: "Old", 299: "Later", 300: "New", 999: "New", 1: None}


def test_open_versions_are_the_replica(spark, odd_dir):
    open_ones = replica_plans.dimension_history(spark, odd_dir).where("valid_to is null").select("table_name", "row_id", "data")
    copies = replica_plans.source_table_replica(spark, odd_dir)
    copies = copies.join(open_ones.select("table_name").distinct(), "table_name").select("table_name", "row_id", "data")
    assert open_ones.count() > 0 and open_ones.exceptAll(copies).isEmpty() and copies.exceptAll(open_ones).isEmpty()


def test_each_difference_from_the_table_is_named(spark):
    stored = spark.createDataFrame([(1, 2.5, "a"), (2, 1.0, "b"), (3, 1.0, "c"), (3, 1.0, "c"), (4, 1.0, None), (None, 0.0, "")],
                                   "id long, price double, name string").withColumn("price", F.col("price").cast("decimal(10,2)"))
    copies = [(1, {"id": 1, "price": "2.50", "name": "a", "other": 1}), (2, {"id": 2, "price": "x", "name": "B"}),
              (3, {"id": 3}), (4, {"id": 4, "name": None}), (5, {"id": 5})]
    copies = spark.createDataFrame([("t", k, json.dumps(data)) for k, data in copies], "table_name string, row_id long, data string")
    found = {r["row_id"]: (r["problem"], r["differing_columns"]) for r in replica.table_differences(copies, stored, "t", "id").collect()}
    assert found == {2: ("different", ["name", "price"]), 3: ("duplicate", None), 5: ("extra", None)}
    gone = replica.table_differences(copies.where("row_id > 1"), stored, "t", "id").where("row_id = 1").first()
    assert gone["problem"] == "missing"


def test_rows_of_event_lines(spark):
    common = {"mid": "m", "uid": "5"}
    lines = [{"common": common, "ts": 86400000, "page": {"page_id": "home", "item": "3", "item_type": "sku"},
              "displays": [{"display_type": "ad", "item": "9"}, 4], "actions": [{"action_id": "cart_add", "ts": 5}, {"action_id": "x", "ts": "y"}]},
             {"common": common, "ts": "7", "start": {}, "page": {"page_id": "home"}, "err": {"error_code": 12}},
             {"common": common, "ts": "soon"}, {"common": {"uid": "5"}, "ts": 1}, {"common": common, "ts": 1, "page": "home"}]
    records = spark.createDataFrame([(0, k, NOON, json.dumps(line)) for k, line in enumerate(lines)] + [(0, 9, NOON, "{cut")], LOG)
    found = events.flatten_events(records).collect()
    assert sorted((r["log_offset"], r["kind"], r["position"], r["ts"], r["item"], r["code"], str(r["dt"])) for r in found
                  if r["kind"] != events.QUARANTINE) == [
        (0, "action", 0, 5, None, "cart_add", "1970-01-01"), (0, "action", 1, 86400000, None, "x", "1970-01-02"),
        (0, "display", 0, 86400000, "9", "ad", "1970-01-02"), (0, "page", 0, 86400000, "3", None, "1970-01-02"),
        (1, "error", 0, 7, None, "12", "1970-01-01")]
    assert {r["log_offset"] for r in found if r["kind"] == events.QUARANTINE} == {2, 3, 9}


def test_persons_equal_a_search_along_all_links(spark):
    draw = random.Random(3)
    lines = [(f"m{draw.randrange(40)}", draw.choice([None, "x", *map(str, range(9, 45))])) for _ in range(60)]
    lines += [(f"c{k // 2}", str(100 + (k + 1) // 2)) for k in range(40)] + [("m1", "007"), ("only", None)]
    person = {("device", m): None for m, _ in lines}
    linked = [(("device", m), ("user", int(u))) for m, u in lines if u and u.isdigit()]
    person |= {user: user[1] for _, user in linked}
    for _ in range(100):
        for device, user in linked:
            least = min(v for v in (person[device], person[user]) if v is not None)
            person[device] = person[user] = least
    members = {}
    for node, root in person.items():
        members.setdefault(node if root is None else root, []).append(node[0])
    want = {(kind, str(name), root, *map(members[(kind, name) if root is None else root].count, ("device", "user")))
            for (kind, name), root in person.items()}
    found = identities.identify_persons(spark.createDataFrame(lines * 2, "mid string, uid string")).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def order(offset: int, kind: str, ts: int, key: int, state, amount="10.00", day="2024-03-05") -> tuple:
    return change(offset, "order_info", kind, ts, id=key, order_status=state, final_total_amount=amount, create_time=f"{day} 10:00:00")


def test_totals_move_when_orders_change(spark, tmp_path):
    feed, out, state = (str(tmp_path / name) for name in ("feed", "out", "state"))
    batches = [
        [order(1, "insert", 10, 1, "1001"), order(2, "insert", 10, 2, "1001", "2.50"), order(3, "insert", 10, 3_000_000, None, "x", "?")],
        [order(4, "update", 20, 1, "1002"), order(2, "insert", 10, 2, "1001", "2.50"), (5, NOON, "{cut")],
        [order(6, "update", 15, 1, "1003"), order(7, "delete", 30, 2, "1001", "2.50"), order(8, "update", 12, 3_000_000, None, "1")]]
    wanted = [{("2024-03-05", "1001", 2, "12.50"), ("None", None, 1, "0.00")},
              {("2024-03-05", "1001", 1, "2.50"), ("2024-03-05", "1002", 1, "10.00"), ("None", None, 1, "0.00")},
              {("2024-03-05", "1002", 1, "10.00"), ("2024-03-05", None, 1, "1.00")}]
    for rows, want in zip(batches, wanted):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(feed)
        finish(status.status_stream(spark.readStream.schema(FEED).parquet(feed), out, state))
        found = status.read_status_totals(spark, out).collect()
        assert {(str(r["dt"]), r["order_status"], r["orders"], str(r["amount"])) for r in found} == want
    assert [r[0] for r in spark.read.parquet(f"{out}/quarantine").select("change_offset").collect()] == [5]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_totals_equal_those_of_the_replica(spark, request, which):
    base = request.getfixturevalue(which)
    changes, _ = replica.table_changes(row_changes(spark, base))
    latest = status.order_versions(replica.latest_changes(changes).where("not deleted"))
    want = latest.groupBy("dt", "order_status").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    found = streams.order_status_stat_stream_load(spark, base)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect())) and found.count() > 0
