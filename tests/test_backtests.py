"""Backtests, moving windows and horizons against brute force, on small histories that the tests make up."""

import datetime
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbands.operators import day_matrix
from riskbands.operators.day_matrix import fund_series
from riskbands.operators.horizon import sum_quantiles
from riskbands.operators.rank_trees import RankTrees
from riskbands.operators.resample import alias_table, recent_counts
from riskbands.plans.backtests import backtest_bands, backtest_rebalancing, rolling_bands
from riskbands.plans.risk import recent_days_risk

START = datetime.date(2024, 1, 1)
RETURNS = "date date, symbol string, pct_change double"
WEIGHTS = "portfolio_id bigint, symbol string, weight double, n bigint"


def made_up_returns(days, symbols="ABCDE", seed=3):
    pick = random.Random(seed)
    return [(START + datetime.timedelta(d), s, round(pick.gauss(0, 1), 2)) for d in range(days) for s in symbols if pick.random() < 0.9]


def funds(*held):
    return [(i, s, 1 / len(symbols), len(symbols)) for i, symbols in enumerate(held) for s in symbols]


def complete(rows, symbols):
    """Dates on which all symbols have a return, and the equally weighted return on each."""
    found = {}
    for date, symbol, pct in rows:
        found.setdefault(date, {}).setdefault(symbol, []).append(pct)
    return {d: sum(sum(f[s]) for s in symbols) / len(symbols) for d, f in sorted(found.items()) if set(symbols) <= set(f)}


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_fund_series_over_one_and_many_blocks(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(day_matrix, "BLOCK_BYTES", block_bytes)
    rows, held = made_up_returns(40), ["A", "AB", "BCDE", "AX", "E"]
    days = spark.createDataFrame(rows, RETURNS).withColumnRenamed("pct_change", "pct_sum")
    got = {r.portfolio_id: (r.days, r.pct) for r in fund_series(days, spark.createDataFrame(funds(*held), WEIGHTS)).collect()}
    for i, symbols in enumerate(held):
        expected = complete(rows, symbols)
        if expected:
            assert [datetime.date(1970, 1, 1) + datetime.timedelta(d) for d in got[i][0]] == list(expected)
            assert np.allclose(got[i][1], list(expected.values()))
        else:
            assert i not in got


def test_only_holdings_are_shuffled_for_fund_series(spark, monkeypatch):
    monkeypatch.setattr(day_matrix, "SLICE_VALUES", 40)
    rows = made_up_returns(40)
    days = spark.createDataFrame(rows, RETURNS).withColumnRenamed("pct_change", "pct_sum")
    series = fund_series(days, spark.createDataFrame(funds(*["ABC"] * 30), WEIGHTS))
    plan = series._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "CoGroup" not in plan  # no copies of the matrix
    assert {r.portfolio_id: len(r.days) for r in series.collect()} == dict.fromkeys(range(30), len(complete(rows, "ABC")))


def test_slices_of_funds_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(day_matrix, "SLICE_VALUES", 400)
    days = spark.createDataFrame(made_up_returns(40), RETURNS).withColumnRenamed("pct_change", "pct_sum")
    weights = spark.createDataFrame(funds(*["ABC"] * 60), WEIGHTS)
    for rows in (fund_series(days, weights), day_matrix.fund_gaps(days, weights)):
        tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("portfolio_id").alias("funds")).collect()
        assert len(tasks) > 8 and max(r.funds for r in tasks) < 15 and sum(r.funds for r in tasks) == 60


def test_funds_across_pieces_of_a_product(monkeypatch):
    import pandas as pd

    vectors = pd.DataFrame({"symbol": ["A", "B", "C"], "days": [np.array([1, 2, 3]), np.array([2, 3]), np.array([1, 3])],
                            "pct": [np.array([1.0, 2, 3]), np.array([20.0, 30]), np.array([100.0, 300])]})
    held = pd.DataFrame([(2, "A", 1.0, 3), (1, "B", 1.0, 2), (2, "B", 1.0, 3), (1, "A", 2.0, 2), (2, "C", 1.0, 3)],
                        columns=["portfolio_id", "symbol", "weight", "n"])
    for size in (1, 50, 1 << 20):
        monkeypatch.setattr(day_matrix, "PRODUCT_BYTES", size)
        got = day_matrix._multiply(held, vectors)
        assert [(r.portfolio_id, r.held, list(r.days), list(r.pct)) for r in got.itertuples()] == [
            (1, 2, [2, 3], [24.0, 36.0]), (2, 3, [3], [333.0])]


@pytest.mark.parametrize("width", [1, 2, 7, 8, 61])
def test_rank_trees_follow_numpy(width):
    values = np.random.default_rng(width).integers(-4, 5, (20, width))
    trees = RankTrees(values)
    for day in range(width):
        trees.change(day, 1)
        if day >= 5:
            trees.change(day - 5, -1)
        window = values[:, max(0, day - 4):day + 1]
        for level in (0.05, 0.5, 0.95):
            assert np.allclose(trees.percentile(level, window.shape[1]), np.percentile(window, 100 * level, axis=1))


def test_later_dates_never_change_a_verdict(spark):
    rows, weights = made_up_returns(80), spark.createDataFrame(funds("A", "BC", "ABCDE"), WEIGHTS)
    counts = []
    for days in range(30, 81, 10):
        known = [r for r in rows if r[0] < START + datetime.timedelta(days)]
        got = {r.portfolio_id: r for r in backtest_bands(spark.createDataFrame(known + known[:50], RETURNS), weights).collect()}
        for i, symbols in enumerate(["A", "BC", "ABCDE"]):
            bps = [np.ceil(round(v * 100, 6)) for v in complete(known, symbols).values()]
            verdicts = [(v < round(np.percentile(bps[:k], 5), 6), v > round(np.percentile(bps[:k], 95), 6)) for k, v in enumerate(bps) if k >= 10]
            if verdicts:
                assert (got[i].days, got[i].below, got[i].above) == (len(verdicts), *np.sum(verdicts, axis=0))
        counts.append(got[0].below)
    assert counts == sorted(counts)


def test_rebalancing_is_judged_by_what_followed_only(spark):
    holdings = spark.createDataFrame([(1, "A", 1000, 3), (1, "B", 1000, 3), (1, "NEW", 1000, 3), (2, "A", 500, 1)],
                                     "portfolio_id bigint, symbol string, total bigint, n bigint")
    before = [(START + datetime.timedelta(d), s, v) for d in range(20) for s, v in (("A", 1.0), ("B", -1.0))]
    after = [(datetime.date(2024, 7, 1), "A", 10.0), (datetime.date(2024, 7, 2), "A", 10.0), (datetime.date(2024, 7, 2), "A", 10.0),
             (datetime.date(2024, 7, 1), "B", -50.0), (datetime.date(2024, 7, 1), "NEW", 900.0)]
    for later in ([], after):
        got = {r.portfolio_id: r for r in backtest_rebalancing(spark.createDataFrame(before + later, RETURNS), holdings, "2024-07-01", trials=1000).collect()}
        assert got[1].losers == 1 and got[2].losers == 0
        assert got[2].equal_value == pytest.approx(got[2].rebalanced_value)
    assert got[1].equal_value == pytest.approx(500 * 1.21 + 500 * 0.5)
    assert got[1].rebalanced_value == pytest.approx(750 * 1.21 + 250 * 0.5)


def test_rolling_bands_equal_every_window(spark):
    rows = made_up_returns(30)
    got = rolling_bands(spark.createDataFrame(rows, RETURNS), spark.createDataFrame(funds("A", "CD", "ABCDE"), WEIGHTS), window=8)
    expected = {}
    for i, symbols in enumerate(["A", "CD", "ABCDE"]):
        days = complete(rows, symbols)
        bps = [np.ceil(round(v * 100, 6)) for v in days.values()]
        expected |= {(i, d): np.percentile(bps[k - 7:k + 1], [5, 50, 95]) / 100 for k, d in enumerate(days) if k >= 7}
    found = {(r.portfolio_id, r.date): (r.p05, r.p50, r.p95) for r in got.collect()}
    assert found.keys() == expected.keys() and all(np.allclose(found[k], expected[k]) for k in found)


def test_alias_table_keeps_the_chances():
    for chances in ([1.0], [0.2, 0.8], 0.9 ** np.arange(50), [0, 0, 5, 1]):
        share, other = alias_table(np.array(chances, dtype=float))
        found = share + np.bincount(other, 1 - share, minlength=len(share))
        assert np.allclose(found / len(share), np.array(chances) / np.sum(chances))


def test_recent_days_are_drawn_more_often(spark):
    ms = spark.createDataFrame([(5,), (5,), (100,)], "m bigint")
    first, again = [{r.m: r.counts for r in recent_counts(0.5)(ms.repartition(n), 1, 2, 200_000).collect()} for n in (1, 3)]
    assert first == again and all(sum(c) == 200_000 for c in first.values())
    assert np.allclose(np.array(first[5]) / 200_000, np.array([1, 2, 4, 8, 16]) / 31, atol=0.01)
    days = [(START + datetime.timedelta(d), "A", float(d)) for d in range(50)]
    got = recent_days_risk(spark.createDataFrame(days, RETURNS), spark.createDataFrame(funds("A"), WEIGHTS), decay=0.5, trials=10_000).collect()
    assert [(r.days, r.p95) for r in got] == [(50, 49.0)] and got[0].p05 >= 43


def test_sums_of_days_equal_enumeration():
    for values in ([3], [5, 5, 5], [-7, 0, 2], [-300, 10, 10, 4000], [1, 2, 3, 4]):
        for draws in (1, 2, 5):
            sums = sorted(map(sum, itertools.product(values, repeat=draws)))
            expected = [next(s for i, s in enumerate(sums) if (i + 1) / len(sums) >= p - 1e-9 and (i + 1 == len(sums) or sums[i + 1] > s))
                        for p in (0.05, 0.5, 0.95)]
            assert sum_quantiles(np.array(values), draws) == expected
