"""Dimension loads keep the latest change of each key, with or without deletes."""

from __future__ import annotations

import json

import pytest

from retailflow.plans import streams

CHANGES = [("insert", 1, "North"), ("insert", 2, "South"), ("update", 1, "Far North"), ("delete", 2, "South")]


@pytest.mark.parametrize("apply_deletes, want", [(False, {1: "Far North", 2: "South"}), (True, {1: "Far North"})])
def test_province_load(spark, tmp_path, apply_deletes, want):
    # Change records made up for this test.
    rows = [(k, json.dumps({"database": "shop", "table": "base_province", "type": kind, "ts": 1_600_000_000 + k,
                            "data": {"id": key, "name": name, "area_code": "1", "iso_code": "X"}}))
            for k, (kind, key, name) in enumerate(CHANGES)]
    feed = spark.createDataFrame(rows, "change_offset long, value string").selectExpr(
        "change_offset", "timestamp'2020-09-01 00:00:00' received_at", "value")
    feed.write.parquet(str(tmp_path / "row_changes.parquet"))
    found = streams.province_dimension_load(spark, str(tmp_path), apply_deletes=apply_deletes)
    assert {r["id"]: r["name"] for r in found.collect()} == want
