"""How forecasts and rebalancing would have fared: past decisions judged by what followed.

Every function here keeps a decision on one side of a date and its outcome on
the other.  Copies of a returns line count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbands.operators.allocation import equal_weights, rebalance
from riskbands.operators.day_matrix import fund_series, padded
from riskbands.operators.materialize import lookup_join, materialize
from riskbands.operators.rank_trees import RankTrees
from riskbands.operators.resample import BAND_LEVELS, BAND_NAMES, DEFAULT_SEED, DEFAULT_TRIALS, whole_basis_points
from riskbands.operators.scenarios import history, symbol_days
from riskbands.plans.risk import symbol_risk

MIN_DAYS = 10  # before the first forecast
WINDOW_DAYS = 60
FUNDS_AT_ONCE = 1000


def distinct_returns(returns: DataFrame) -> DataFrame:
    """``date, symbol, pct_change`` without the copies of a row."""
    return returns.select("date", "symbol", "pct_change").distinct()


def _by_funds(judge: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Task function: ``judge`` gets funds, their values in basis points as rows of a table, and their numbers of days."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("pct", key=lambda column: column.map(len))  # rows of like lengths together
            for start in range(0, len(batch), FUNDS_AT_ONCE):
                funds = batch.iloc[start:start + FUNDS_AT_ONCE]
                yield judge(funds, padded(map(whole_basis_points, funds["pct"]), fill=0), funds["pct"].map(len).to_numpy())
    return run


def backtest_bands(returns: DataFrame, weights: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """``portfolio_id, days, below, above, below_rate``: how often a fund's day fell outside its forecast.

    The forecast for a complete date is the 5th and 95th percentile of the
    fund's complete dates before it, of which there must be ``min_days``.
    Days equal to a forecast are inside.  Later dates never change the
    verdict on an earlier one.
    """
    def judge(funds: pd.DataFrame, values: np.ndarray, days: np.ndarray) -> pd.DataFrame:
        trees = RankTrees(values)
        below, above = np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=np.int64)
        for day in range(values.shape[1]):
            live = days > day
            if day >= min_days:
                below += live & (values[:, day] < trees.percentile(BAND_LEVELS[0], day))
                above += live & (values[:, day] > trees.percentile(BAND_LEVELS[2], day))
            trees.change(day, 1, live)
        tested = days - min_days
        return pd.DataFrame({"portfolio_id": funds["portfolio_id"].to_numpy(), "days": tested, "below": below, "above": above,
                             "below_rate": below / np.maximum(tested, 1)})

    series = fund_series(history(distinct_returns(returns)), weights).where(F.size("pct") > min_days)
    return series.select("portfolio_id", "pct").mapInPandas(
        _by_funds(judge), "portfolio_id bigint, days bigint, below bigint, above bigint, below_rate double")


def rolling_bands(returns: DataFrame, weights: DataFrame, window: int = WINDOW_DAYS) -> DataFrame:
    """``portfolio_id, date, p05, p50, p95`` of the latest ``window`` complete dates, for each that ends a full window."""
    def judge(funds: pd.DataFrame, values: np.ndarray, days: np.ndarray) -> pd.DataFrame:
        trees, out = RankTrees(values), []
        dates = padded(funds["days"], fill=0)
        for day in range(values.shape[1]):
            live = days > day
            trees.change(day, 1, live)
            if day >= window:
                trees.change(day - window, -1, live)
            if day >= window - 1:
                bands = {name: trees.percentile(level, window)[live] / 100 for level, name in zip(BAND_LEVELS, BAND_NAMES)}
                out.append(pd.DataFrame({"portfolio_id": funds["portfolio_id"].to_numpy()[live], "day": dates[live, day], **bands}))
        return pd.concat(out)

    series = fund_series(history(returns), weights).where(F.size("pct") >= window)
    rows = series.mapInPandas(_by_funds(judge), "portfolio_id bigint, day int, p05 double, p50 double, p95 double")
    return rows.select("portfolio_id", F.date_from_unix_date("day").alias("date"), "p05", "p50", "p95")


def backtest_rebalancing(returns: DataFrame, holdings: DataFrame, split: str, seed: int = DEFAULT_SEED,
                         trials: int = DEFAULT_TRIALS) -> DataFrame:
    """``portfolio_id, losers, equal_value, rebalanced_value``: does halving losers pay off?

    Losers are found from the returns before the date ``split`` alone.  Both
    allocations are then held without trading: a holding grows by all its
    returns from ``split`` on, and money left uninvested keeps its value.
    Symbols without a return before ``split`` are no holdings.
    """
    rows = materialize(distinct_returns(returns))
    earlier = F.col("date") < F.lit(split).cast("date")
    days = materialize(symbol_days(rows.where(earlier)))
    growth = materialize(rows.where(~earlier).groupBy("symbol").agg(F.product(1 + F.col("pct_change") / 100).alias("growth")))

    known = lookup_join(holdings.drop("n"), materialize(days.select("symbol").distinct()), ["symbol"], salts=16)
    held = materialize(known.withColumn("n", F.count("*").over(Window.partitionBy("portfolio_id"))))
    moved = rebalance(symbol_risk(rows, equal_weights(held), seed, trials, days=days), held).drop("n", "weight")
    grown = (lookup_join(held.join(moved, ["portfolio_id", "symbol"]), growth, ["symbol"], "left", salts=16)
             .withColumn("growth", F.coalesce("growth", F.lit(1.0))))
    uninvested = F.first("total") - F.sum("amount")
    return grown.groupBy("portfolio_id").agg(
        F.count_if("is_loss").alias("losers"),
        F.sum(F.col("total") / F.col("n") * F.col("growth")).alias("equal_value"),
        (F.sum(F.col("amount") * F.col("growth")) + uninvested).alias("rebalanced_value"))
