"""What a micro-batch reads of earlier ones: all that counts, and no more as batches go by."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from retailflow import schemas
from retailflow.sinks import tables
from retailflow.sources.streams import app_log_stream, change_stream
from retailflow.streaming import batches, logs
from retailflow.streaming.runner import finish
from retailflow.streaming.warehouse import warehouse_stream

ROWS = schemas.columns_schema("id bigint, name string, seq bigint")


def test_folded_state_is_complete_and_stays_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    path, latest, files = str(tmp_path / "state"), {}, {}
    for batch in range(8):
        for _ in range(2 if batch in (3, 4) else 1):  # a batch that is replayed changes nothing
            tables.fold_deltas(spark, path, ROWS, batch, "id", "seq")
            if batch != 5:  # a batch without records writes nothing
                seq = 100 - batch if batch == 4 else batch  # the fifth batch holds the newest change
                tables.commit_batch(spark.createDataFrame([(0, f"b{batch}", seq), (batch, None, seq)], ROWS), path, batch)
                latest |= {batch: seq, 0: max(seq, latest.get(0, 0))}
        seen = tables.read_folded(spark, path, ROWS, batch + 1)
        files[batch] = len(seen.inputFiles())
        newest = {}
        for r in seen.collect():
            newest[r["id"]] = max(r["seq"], newest.get(r["id"], 0))
        assert newest == latest
    assert max(files[k] for k in (6, 7)) <= max(files[k] for k in (3, 4, 5))


def test_without_a_fold_all_deltas_count(spark, tmp_path, monkeypatch):
    for batch in range(4):
        tables.commit_batch(spark.createDataFrame([(batch, "x", batch)], ROWS), str(tmp_path), batch)
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    assert {r["id"] for r in tables.read_folded(spark, str(tmp_path), ROWS, 4).collect()} == {0, 1, 2, 3}


def test_lookups_read_only_the_ranges_they_need(spark, tmp_path):
    path, far = str(tmp_path / "ids"), 5 * tables.KEYS_IN_RANGE
    ids = schemas.columns_schema("id bigint")

    def rows(*keys):
        return spark.createDataFrame([(k,) for k in keys], ids)

    for _ in range(2):
        tables.commit_keyed(rows(1, far, -1, None), path, "id", 0)
    tables.commit_keyed(rows(2, far + 1), path, "id", 1)
    near = tables.read_keyed(spark, path, ids, rows(7, None), "id", 2)
    assert sorted(r["id"] for r in near.collect()) == [1, 2]
    assert all("keys=0/" in f for f in near.inputFiles())
    # A replay of the second batch does not see its own rows.
    assert [r["id"] for r in tables.read_keyed(spark, path, ids, rows(far), "id", 1).collect()] == [far]
    assert tables.read_keyed(spark, path, ids, rows(None), "id", 2).isEmpty()
    assert tables.read_keyed(spark, path, ids, rows(far * 9), "id", 2).isEmpty()


def test_warehouse_job_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)

    def order(key, user, day):
        return "order_info", "insert", {"id": key, "user_id": user, "province_id": 1, "create_time": f"2020-09-0{day} 10:00:00"}

    def province(name):
        return "base_province", "update", {"id": 1, "name": name}

    # Change records made up for this test, one file and so one batch each.
    changes_of = [[province("Old"), order(1, 7, 2)], [order(2, 7, 1), order(3, 8, 3)], [province("New")],
                  [order(1, 7, 2), order(4, 8, 1), order(5, None, 1)], [order(6, 9, 4), order(7, 9, 3)]]
    for n, changes in enumerate(changes_of):
        rows = [(10 * n + k, json.dumps({"database": "shop", "table": table, "type": kind, "ts": 1_600_000_000 + n, "data": data}))
                for k, (table, kind, data) in enumerate(changes)]
        feed = spark.createDataFrame(rows, "change_offset long, value string").selectExpr(
            "change_offset", "timestamp'2020-09-05 00:00:00' received_at", "value")
        feed.coalesce(1).write.parquet(str(tmp_path / f"in/n={n}"))
        # The job stops after each file and goes on from its checkpoint.
        query, kept = warehouse_stream(spark, change_stream(spark, f"{tmp_path}/in/*"), str(tmp_path / "out"),
                                       str(tmp_path / "ck"), ("orders",), tables=("base_province", "user_info"))
        finish(query)
    found = {r["id"]: (r["if_first_order"], r["province_name"]) for r in kept.stored_orders().collect()}
    assert found == {1: ("1", "Old"), 2: ("0", "Old"), 3: ("1", "Old"), 4: ("0", "New"), 5: ("0", "New"),
                     6: ("0", "New"), 7: ("1", "New")}
    published = spark.read.parquet(str(tmp_path / "out/topics/dwd_order_info"))
    assert sorted(r["key"] for r in published.select("key").collect()) == list("1234567")
    assert spark.read.parquet(str(tmp_path / "out/dim/base_province/folded=4")).count() == 1


def test_seen_offsets_are_few_runs_and_late_records_pass(spark, tmp_path):
    path, key = str(tmp_path / "seen"), ("log_partition", "log_offset")

    def offsets(first, last, part=0):
        return spark.range(first, last).selectExpr(f"{part} log_partition", "id log_offset", "'x' value")

    for batch in range(4):  # a million offsets; one of them, 300000, is missing
        new = offsets(250_000 * batch, 250_000 * (batch + 1)).where("log_offset <> 300000")
        batches.remember(batches.unseen(new, path, key, batch), path, key, batch)
    assert spark.read.parquet(path).count() == 5
    again = offsets(299_990, 300_010).unionAll(offsets(300_000, 300_001)).unionAll(offsets(5, 6, part=1))
    found = batches.unseen(again.unionAll(offsets(1_000_000, 1_000_002)), path, key, 4)
    assert sorted((r[0], r[1]) for r in found.collect()) == [(0, 300_000), (0, 1_000_000), (0, 1_000_001), (1, 5)]


def test_partitions_follow_the_text_of_a_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "TEXT_IN_PARTITION", 1_000)
    for number in (100, 200):
        records = spark.range(number).selectExpr("id change_offset", "current_timestamp() received_at", "repeat('x', 100) value")
        new = batches.unseen(batches.dealt(records, batches.CHANGE_KEY), str(tmp_path / "seen"), batches.CHANGE_KEY, 0)
        assert (new.rdd.getNumPartitions(), new.count()) == (number // 10, number)
    assert batches.dealt(records.limit(0), batches.CHANGE_KEY).count() == 0


def test_log_records_stay_as_dealt_when_seen_ones_are_left_out(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "TEXT_IN_PARTITION", 1_000)
    path, key = str(tmp_path / "seen"), batches.LOG_KEY
    lines = spark.range(200).selectExpr("int(id % 2) log_partition", "id log_offset", "repeat('x', 100) value")
    batches.remember(lines.where("log_offset < 50"), path, key, 0)
    new = batches.unseen(batches.dealt(lines, key), path, key, 1)
    assert (new.rdd.getNumPartitions(), new.count()) == (20, 150)


def test_an_unfinished_batch_is_invisible_until_its_replay(spark, tmp_path, monkeypatch):
    # Log lines made up for this test.
    lines = [(0, k, line) for k, line in enumerate(['{"common":{"mid":"m"},"start":{},"ts":1}', '{"page":{}}', "broken"])]
    spark.createDataFrame(lines, "log_partition int, log_offset long, value string").selectExpr(
        "log_offset", "log_partition", "timestamp'2020-09-05 00:00:00' received_at", "value").write.parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")

    def run():
        finish(logs.split_and_archive(app_log_stream(spark, str(tmp_path / "in")), out, str(tmp_path / "ck")))

    def stopped(rows, path, batch_id):
        raise OSError("the job was stopped")

    with monkeypatch.context() as patched:
        patched.setattr(logs, "commit_batch", stopped)  # after the archive, before the other outputs
        with pytest.raises(StreamingQueryException):
            run()
    assert spark.read.parquet(f"{out}/archive").count() == 3 and logs.read_archive(spark, out).isEmpty()
    run()
    assert sorted(r["kind"] for r in logs.read_archive(spark, out).collect()) == ["event", "reject", "start"]
    assert spark.read.parquet(f"{out}/start").count() == 1
