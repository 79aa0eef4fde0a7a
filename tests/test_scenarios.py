"""Holdings joined to histories."""

import datetime

from pyspark.sql import functions as F

from riskbands.operators import scenarios


def test_holdings_of_a_popular_symbol_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(scenarios, "HISTORY_HOLDINGS", 20)
    returns = spark.createDataFrame([(datetime.date(2024, 1, d), s, float(d)) for s in "AB" for d in (2, 3, 3)], "date date, symbol string, pct_change double")
    weights = spark.createDataFrame([(i, "A", 0.5) for i in range(200)] + [(7, "B", 0.5), (8, "C", 0.5)], "portfolio_id bigint, symbol string, weight double")
    rows = scenarios.attach_weights(returns, weights)
    assert rows.groupBy("symbol").count().orderBy("symbol").collect() == [("A", 600), ("B", 3)]
    assert rows.distinct().count() == 402
    tasks = rows.where("symbol = 'A'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 300


def test_holdings_are_joined_to_histories_without_being_stored(spark, stored):
    returns = spark.createDataFrame([(datetime.date(2024, 1, 2), "A", 3.0)], "date date, symbol string, pct_change double")
    weights = spark.createDataFrame([(1, "A", 0.5), (2, "A", 1.0)], "portfolio_id bigint, symbol string, weight double")
    assert sorted(r.contribution for r in scenarios.symbol_contributions(returns, weights).collect()) == [1.5, 3.0]
    assert stored and not any("portfolio_id" in columns for columns in stored)
