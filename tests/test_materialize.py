"""Lookups are broadcast only while they are small in rows and in bytes."""

import pytest
from pyspark.sql import functions as F

from riskbands.operators import materialize


@pytest.mark.parametrize("limits", [(10, 1 << 20), (2, 1 << 20), (10, 1000)])
def test_wide_and_long_lookups_join_without_broadcast(spark, monkeypatch, limits):
    monkeypatch.setattr(materialize, "BROADCAST_ROW_LIMIT", limits[0])
    monkeypatch.setattr(materialize, "BROADCAST_BYTE_LIMIT", limits[1])
    lookup = spark.createDataFrame([("a", [1.0] * 100), ("b", [2.0] * 100), ("c", None)], "k string, v array<double>")
    rows = spark.createDataFrame([("a", i) for i in range(50)] + [("z", 0), (None, 1)], "k string, i int")
    joined = materialize.lookup_join(rows, lookup, ["k"], "left", salts=4)
    plan = joined._jdf.queryExecution().toString()
    assert ("BroadcastHashJoin" in plan) == (limits == (10, 1 << 20))
    assert joined.agg(F.sum(F.when(F.col("v").isNotNull(), 1)), F.count("*")).first() == (50, 52)
