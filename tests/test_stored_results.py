"""Tables that jobs write beside what they return."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailflow.functions.parse import digits_number
from retailflow.plans import warehouse
from retailflow.sinks.tables import upserted


def test_upserts_replace_rows_by_key(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "id long, name string"

    def put(*rows):
        return {tuple(r) for r in upserted(spark.createDataFrame(rows, schema), path, "id", 4).select("id", "name").collect()}

    first = [(k, "old") for k in range(20)]
    assert put(*first) == set(first) == put(*first)
    assert put((3, "new"), (99, None)) == {(k, "new" if k == 3 else "old") for k in range(20)} | {(99, None)}
    assert len(put()) == 21


def test_buyer_status_is_stored_and_can_be_written_again(spark, odd_dir, tmp_path):
    path = str(tmp_path / "status")
    first = warehouse.user_status_backfill(spark, odd_dir, path).collect()
    assert first and sorted(first) == sorted(warehouse.user_status_backfill(spark, odd_dir, path).collect())


def test_lines_without_a_whole_quantity_are_kept_aside(spark, odd_dir, tmp_path):
    path = str(tmp_path / "lines")
    kept = warehouse.order_detail_enrich_backfill(spark, odd_dir, path).select("id")
    aside = spark.read.parquet(path)
    assert aside.count() > 0 and aside.where(digits_number(F.col("sku_num")).isNotNull()).isEmpty()
    stored = spark.read.parquet(f"{odd_dir}/order_detail.parquet").select("id")
    assert kept.unionAll(aside.select("id")).exceptAll(stored).isEmpty() and kept.count() + aside.count() == stored.count()
