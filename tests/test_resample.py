import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbands.functions.scalars import to_basis_points
from riskbands.operators import day_matrix, materialize, resample
from riskbands.operators.resample import (
    attach_draws,
    draw_counts,
    holding_bands,
    poisson_counts,
    symbol_offsets,
    trial_hashes_python,
    trial_table,
    weighted_bands,
    whole_basis_points,
)
from riskbands.plans import risk
from riskbands.plans.risk import portfolio_risk


def test_trial_table_matches_md5(spark):
    table = trial_table(spark, 42, 2, 5000)
    assert np.array_equal(np.sort([r.h for r in spark.read.parquet(table).collect()]), np.sort(trial_hashes_python(42, 2, 5000)))
    assert trial_table(spark, 42, 2, 5000) == table


def test_draw_counts_brute_force(spark):
    trials = 5000
    hashes = trial_hashes_python(42, 1, trials)
    ms = spark.createDataFrame([(m,) for m in [1, 2, 7, 7, 250, 9000]], "m bigint")
    got = {r.m: r.counts for r in draw_counts(ms, 42, 1, trials).collect()}
    assert got == {m: np.bincount(hashes % m, minlength=m).tolist() for m in [1, 2, 7, 250, 9000]}


def test_poisson_counts_mean(spark):
    ms = spark.createDataFrame([(10,), (1000,)], "m bigint")
    assert all(abs(sum(r.counts) - 100000) < 2000 for r in poisson_counts(ms, 1, 2, 100000).collect())


def test_weighted_bands_interpolate(spark):
    df = spark.createDataFrame([(1, 1, 2), (1, 5, 1), (1, 9, 3), (1, 100, 0), (2, 4, 1)],
                               "g bigint, bps bigint, draws bigint")
    got = {r.g: (r.p05, r.p50, r.p95) for r in weighted_bands(df, ["g"]).collect()}
    assert got[1] == (0.01, 0.07, 0.09) and got[2] == (0.04, 0.04, 0.04)
    plain = spark.createDataFrame([(1, v) for v in [3, 1, 2, 10]], "g bigint, bps bigint")
    expected = np.percentile([3, 1, 2, 10], [5, 50, 95]) / 100
    got = weighted_bands(plain, ["g"], frequency=None).collect()[0]
    assert np.allclose([got.p05, got.p50, got.p95], expected)


def holdings_and_days(spark):
    days = spark.createDataFrame(
        [(s, datetime.date(2024, 1, d), d - 3.0) for s, ds in {"B": [2, 3, 5], "A": [1, 2], "C": [4]}.items() for d in ds],
        "symbol string, date date, pct_sum double")
    weights = spark.createDataFrame([(1, "C", 0.5), (1, "A", 0.5), (2, "B", 1.0)], "portfolio_id bigint, symbol string, weight double")
    return days, weights


def test_symbol_offsets_number_like_one_global_order(spark):
    got = {(r.portfolio_id, r.symbol): (r.offset, r.cnt, r.m) for r in symbol_offsets(*holdings_and_days(spark)).collect()}
    assert got == {(1, "A"): (0, 2, 3), (1, "C"): (2, 1, 3), (2, "B"): (0, 3, 3)}


def test_holding_bands_take_their_slice_of_the_draws(spark, monkeypatch):
    days, weights = holdings_and_days(spark)
    draws = spark.createDataFrame([(3, [1, 0, 4])], "m bigint, counts array<bigint>")
    for limit in (materialize.BROADCAST_ROW_LIMIT, 0):  # broadcast, and copied under salts
        monkeypatch.setattr(materialize, "BROADCAST_ROW_LIMIT", limit)
        got = {(r.portfolio_id, r.symbol): (r.p05, r.p50, r.p95) for r in holding_bands(days, symbol_offsets(days, weights), draws).collect()}
        expected = np.percentile([-1] + [2] * 4, [5, 50, 95])
        assert got[1, "A"] == (-1.0,) * 3 and got[1, "C"] == (0.5,) * 3
        assert np.allclose(got[2, "B"], expected)


def test_holding_bands_in_many_slices_and_with_a_negative_weight(spark, monkeypatch):
    monkeypatch.setattr(resample, "SLICE_VALUES", 4)  # a copy of the draws for every holding
    monkeypatch.setattr(resample, "BAND_VALUES", 1)
    days, _ = holdings_and_days(spark)
    weights = spark.createDataFrame([(i, "B", -1.0 if i % 2 else 2.0) for i in range(9)], "portfolio_id bigint, symbol string, weight double")
    draws = spark.createDataFrame([(3, [1, 0, 4])], "m bigint, counts array<bigint>")
    got = {r.portfolio_id: (r.p05, r.p50, r.p95) for r in holding_bands(days, symbol_offsets(days, weights), draws).collect()}
    assert len(got) == 9
    for fund, bands in got.items():
        assert np.allclose(bands, np.percentile(np.array([-1] + [2] * 4) * (-1 if fund % 2 else 2), [5, 50, 95]))


def test_slices_of_holdings_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(day_matrix, "SLICE_VALUES", 20)
    monkeypatch.setattr(resample, "SLICE_VALUES", 20)
    days, _ = holdings_and_days(spark)
    weights = spark.createDataFrame([(i, "B", 1.0) for i in range(60)], "portfolio_id bigint, symbol string, weight double")
    draws = spark.createDataFrame([(3, [1, 1, 1])], "m bigint, counts array<bigint>")
    tasks = holding_bands(days, symbol_offsets(days, weights), draws).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 60


def test_draw_counts_are_dealt_to_slices_without_another_shuffle(spark):
    days, weights = holdings_and_days(spark)
    draws = spark.createDataFrame([(3, [1, 0, 4])], "m bigint, counts array<bigint>")
    plan = holding_bands(days, symbol_offsets(days, weights), draws)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_lengths_are_read_from_series_only_if_there_are_many_dates(spark, monkeypatch):
    days, weights = holdings_and_days(spark)
    weights, seen = weights.withColumn("n", F.when(F.col("portfolio_id") == 1, 2).otherwise(1).cast("bigint")), []

    def sampler(m_values, *args):
        seen.append(("MapInArrow" in m_values._jdf.queryExecution().optimizedPlan().toString(), sorted({r.m for r in m_values.collect()})))
        return draw_counts(m_values, *args)

    bands = [portfolio_risk(None, weights, trials=1000, sampler=sampler, days=days).collect()]
    monkeypatch.setattr(resample, "FEW_DATES", 4)
    bands.append(portfolio_risk(None, weights, trials=1000, sampler=sampler, days=days).collect())
    assert seen == [(False, [1, 2, 3, 4, 5]), (True, [3])] and bands[0] == bands[1] and len(bands[0]) == 1


def test_bootstrap_draws_without_computing_series_twice(spark, monkeypatch):
    days, weights = holdings_and_days(spark)
    plans = []

    def draw(m_values, *args):
        plans.append(m_values._jdf.queryExecution().optimizedPlan().toString())
        return draw_counts(m_values, *args)

    monkeypatch.setattr(risk, "draw_counts", draw)
    returns = days.withColumnRenamed("pct_sum", "pct_change")
    rows = risk.bootstrap(returns, weights.where("portfolio_id = 2").withColumn("n", F.lit(1).cast("bigint")), trials=1000).collect()
    assert sum(r.draws for r in rows) == 1000 and {r.date.day for r in rows} == {2, 3, 5}
    assert len(plans) == 1 and "MapInArrow" not in plans[0]


def test_fund_returns_are_computed_without_storing_holdings(spark, stored):
    days, weights = holdings_and_days(spark)
    series = day_matrix.fund_series(days, weights.withColumn("n", F.when(F.col("portfolio_id") == 1, 2).otherwise(1)))
    assert [(r.portfolio_id, r.pct) for r in series.collect()] == [(2, [-1.0, 0.0, 2.0])] and stored == []


def test_rows_in_ascending_order():
    rows = [np.array([3.0, 1, 2]), np.array([]), np.array([0.0, -1])]
    assert resample.ascending(rows).tolist() == [1, 2, 0, 4, 3] and resample.ascending([]).tolist() == []


def test_holding_without_draws_fails_naming_it(spark):
    days, weights = holdings_and_days(spark)
    draws = spark.createDataFrame([(3, [5, 0, 0])], "m bigint, counts array<bigint>")
    with pytest.raises(Exception, match="no trial drew a scenario of holding C of portfolio 1"):
        holding_bands(days, symbol_offsets(days, weights), draws).collect()


def test_held_symbol_without_history_fails_naming_it(spark):
    days, weights = holdings_and_days(spark)
    with pytest.raises(Exception, match="held symbol C of portfolio 1"):
        symbol_offsets(days.where("symbol != 'C'"), weights).collect()


def test_attached_draws_drop_undrawn_scenarios(spark):
    scenarios = spark.createDataFrame([(2, 0), (2, 1)], "m bigint, idx bigint")
    draws = spark.createDataFrame([(2, [0, 7])], "m bigint, counts array<bigint>")
    assert [tuple(r) for r in attach_draws(scenarios, draws).collect()] == [(2, 1, 7)]


def test_whole_basis_points_follow_the_column_function(spark):
    values = [0.0, 0.07, -0.07, 0.001, -0.001, 1.000000005, 329.01000000499994, -3.3300000050000003, 5e-9, 4.9e-9, -5e-9, 12.345]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(to_basis_points("v").alias("b"))
    assert whole_basis_points(np.array(values)).tolist() == [r.b for r in df.collect()]
