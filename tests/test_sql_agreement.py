"""Batch jobs agree with their DuckDB statements on the small and odd tables."""

from __future__ import annotations

import pytest

from retailflow.plans import replica
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replica_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(replica.source_table_replica(spark, base).drop("data"), duck(base), replica.SOURCE_REPLICA_SQL)
