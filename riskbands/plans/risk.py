"""The two resampling passes, the rebalance between them, and the report.

* Pass one (``symbol_risk``) resamples each fund's (symbol, date)
  scenarios and gives every holding a one-day band of its weighted return.
* Pass two (``portfolio_risk``) resamples whole complete trading days, so
  the symbols of a fund stay correlated, and gives the fund's band.
* ``rebalanced_risk`` runs pass one on equal weights, halves every holding
  whose median is flat or negative, gives the freed money to the gainers,
  runs pass two on the new weights and values the fund in dollars.

Bands are percent; trials are whole basis points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbands.functions.scalars import dollar_value, to_basis_points
from riskbands.operators.allocation import equal_weights, rebalance, rebalance_lots
from riskbands.operators.horizon import horizon_sums
from riskbands.operators.resample import (
    BAND_NAMES,
    DEFAULT_SEED,
    DEFAULT_TRIALS,
    PORTFOLIO_PASS,
    SMALL_DRAWS,
    SYMBOL_PASS,
    attach_draws,
    draw_counts,
    holding_bands,
    number_by_date,
    possible_lengths,
    recent_counts,
    series_bands,
    symbol_offsets,
    weighted_bands,
    worst_days,
)
from riskbands.operators.day_matrix import fund_series, mean_parts
from riskbands.operators.materialize import lookup_join, materialize
from riskbands.operators.scenarios import history, symbol_days

Sampler = Callable[[DataFrame, int, int, int], DataFrame]


def symbol_risk(returns: DataFrame, weights: DataFrame, seed: int = DEFAULT_SEED,
                trials: int = DEFAULT_TRIALS, sampler: Sampler = draw_counts,
                days: DataFrame | None = None) -> DataFrame:
    """Pass one: ``portfolio_id, symbol, p05, p50, p95`` of each holding's weighted return.

    The fund's scenarios are its distinct (symbol, date) pairs of held
    symbols over all dates, valued ``ceil(round(100 * pct * weight, 6))``
    bps and numbered by symbol then date; ``trials`` draws are shared among
    them, so each symbol gets draws in proportion to its dates.  A held
    symbol without return rows fails the job, and so does a holding of
    which no scenario was drawn.  ``days`` is the materialised history when
    the caller already has it.
    """
    days = history(returns) if days is None else days
    offsets = materialize(symbol_offsets(days, weights))
    draws = materialize(sampler(offsets.select("m"), seed, SYMBOL_PASS, trials))
    return holding_bands(days, offsets, draws)


def portfolio_risk(returns: DataFrame, weights: DataFrame, seed: int = DEFAULT_SEED,
                   trials: int = DEFAULT_TRIALS, sampler: Sampler = draw_counts,
                   days: DataFrame | None = None) -> DataFrame:
    """Pass two: ``portfolio_id, p05, p50, p95`` of the fund's daily return.

    Scenarios are the fund's complete dates (every weighted symbol has a
    return that day), numbered by date.  A fund with no complete date has
    no row.
    """
    days = history(returns) if days is None else days
    series = fund_series(days, weights)
    draws = materialize(sampler(possible_lengths(days, series), seed, PORTFOLIO_PASS, trials))
    return series_bands(series, draws).select("portfolio_id", "p05", "p50", "p95")


RECENT_DECAY = 0.98


def recent_days_risk(returns: DataFrame, weights: DataFrame, decay: float = RECENT_DECAY, seed: int = DEFAULT_SEED,
                     trials: int = DEFAULT_TRIALS) -> DataFrame:
    """``portfolio_id, days, p05, p50, p95`` like ``portfolio_risk``, but recent days are drawn more often.

    Each complete date has ``decay`` times the chance of the next one.
    """
    days = history(returns)
    series = fund_series(days, weights)
    draws = materialize(recent_counts(decay)(possible_lengths(days, series), seed, PORTFOLIO_PASS, trials))
    return series_bands(series, draws)


def horizon_risk(returns: DataFrame, weights: DataFrame, days: int = 10) -> DataFrame:
    """``portfolio_id, total, worst, likely, best`` after ``days`` trading days, from the exact distribution of their sum.

    Each day is one of the fund's complete dates, all equally likely, and
    returns add up without compounding.  ``weights`` has ``total``, too.
    """
    sums = horizon_sums(fund_series(history(returns), weights), days)
    percent = sums.select("portfolio_id", *[(F.col(c) / 100).alias(c) for c in BAND_NAMES])
    return scenario_values(percent, fund_totals(weights))


def bootstrap(returns: DataFrame, weights: DataFrame, seed: int = DEFAULT_SEED,
              trials: int = DEFAULT_TRIALS) -> DataFrame:
    """``portfolio_id, date, draws``: how often pass two picks each complete date."""
    days = history(returns)
    series = fund_series(days, weights).select("portfolio_id", "days", F.size("days").cast("bigint").alias("m"))
    draws = materialize(draw_counts(possible_lengths(days, series), seed, PORTFOLIO_PASS, trials))
    return (lookup_join(series, draws, ["m"], row_limit=SMALL_DRAWS, salts=16)
            .select("portfolio_id", F.inline(F.arrays_zip("days", F.col("counts").alias("draws")))).where("draws > 0")
            .select("portfolio_id", F.date_from_unix_date("days").alias("date"), "draws"))


def historical_bands(returns: DataFrame, weights: DataFrame) -> DataFrame:
    """``portfolio_id, days, p05, p50, p95`` over the complete dates, each once."""
    return series_bands(fund_series(history(returns), weights))


def historical_symbol_bands(returns: DataFrame) -> DataFrame:
    """``symbol, days, p05, p50, p95`` of each symbol alone, each date once."""
    days = symbol_days(returns).withColumn("bps", to_basis_points("pct_sum"))
    return weighted_bands(days, ["symbol"], frequency=None, count="days")


def loss_drivers(returns: DataFrame, weights: DataFrame) -> DataFrame:
    """``portfolio_id, symbol, tail_days, contribution, dollars``: each holding's part in its fund's worst days.

    The worst days are the complete dates at or below the fund's own
    historical 5th percentile.  ``contribution`` is the holding's mean
    weighted return on them, in percent of the fund, so a fund's
    contributions add up to its mean return on these days.  ``weights`` has
    ``portfolio_id, symbol, total, weight, n``.
    """
    days = history(returns)
    chosen = worst_days(fund_series(days, weights))
    return (mean_parts(days, weights, chosen).join(fund_totals(weights), "portfolio_id")
            .select("portfolio_id", "symbol", "tail_days", "contribution", (F.col("total") * F.col("contribution") / 100).alias("dollars")))


def symbol_universe_risk(returns: DataFrame, seed: int = DEFAULT_SEED,
                         trials: int = DEFAULT_TRIALS) -> DataFrame:
    """``symbol, days, p05, p50, p95`` of every symbol held alone (weight 1).

    Each symbol's scenarios are its return dates numbered by date, drawn
    with the pass-one trial hashes.
    """
    days = materialize(number_by_date(history(returns), "symbol").withColumn(
        "bps", to_basis_points("pct_sum")))
    draws = materialize(draw_counts(days.select("m"), seed, SYMBOL_PASS, trials))
    bands = weighted_bands(attach_draws(days, draws), ["symbol"])
    counts = days.groupBy("symbol").agg(F.first("m").alias("days"))
    return counts.join(bands, "symbol").select("symbol", "days", "p05", "p50", "p95")


def fund_totals(holdings: DataFrame) -> DataFrame:
    return holdings.select("portfolio_id", "total").dropDuplicates(["portfolio_id"])


def scenario_values(bands: DataFrame, totals: DataFrame) -> DataFrame:
    """Worst, most likely and best value in whole dollars from a fund's band.

    ``total + floor(round(total * p / 100, 6) + 0.5)`` for p05, p50, p95.
    """
    return bands.join(totals, "portfolio_id").select(
        "portfolio_id", "total",
        dollar_value("total", "p05").alias("worst"),
        dollar_value("total", "p50").alias("likely"),
        dollar_value("total", "p95").alias("best"))


def rebalanced_weights(returns: DataFrame, holdings: DataFrame, seed: int = DEFAULT_SEED,
                       trials: int = DEFAULT_TRIALS, sampler: Sampler = draw_counts,
                       days: DataFrame | None = None) -> DataFrame:
    """Pass one on equal weights, then the one-step rebalance (materialised)."""
    bands = symbol_risk(returns, equal_weights(holdings), seed, trials, sampler, days)
    return materialize(rebalance(bands, holdings))


def rebalanced_risk(returns: DataFrame, holdings: DataFrame, seed: int = DEFAULT_SEED,
                    trials: int = DEFAULT_TRIALS) -> DataFrame:
    """``portfolio_id, total, worst, likely, best`` after rebalancing each fund once."""
    days = history(returns)
    weights = rebalanced_weights(returns, holdings, seed, trials, days=days)
    bands = portfolio_risk(returns, weights, seed, trials, days=days)
    return scenario_values(bands, fund_totals(holdings))


def rebalanced_lots_risk(returns: DataFrame, weights: DataFrame, weights_dir: str, seed: int = DEFAULT_SEED,
                         trials: int = DEFAULT_TRIALS) -> DataFrame:
    """``portfolio_id, total, worst, likely, best`` of funds with any weights after rebalancing each once.

    ``weights`` has ``portfolio_id, symbol, total, weight, n``.  Each
    holding's new weight and dollar amount are written as Parquet to the new
    folder ``weights_dir``.
    """
    days = history(returns)
    rebalance_lots(symbol_risk(returns, weights, seed, trials, days=days), weights).write.parquet(weights_dir)
    moved = returns.sparkSession.read.parquet(weights_dir)
    return scenario_values(portfolio_risk(returns, moved, seed, trials, days=days), fund_totals(weights))


REPORT_LINES = (
    "Your initial investment is $",
    "In the Worst Case your stock holding could be $",
    "In the Most Likely Case your stock holding could be $",
    "In the Best Case your stock holding could be $",
)


def format_report(values: DataFrame) -> DataFrame:
    """Four report lines per fund: ``portfolio_id, line_no, line``.

    Dollars print as plain integers: no sign when positive, no separators
    and no decimals.
    """
    texts = F.array(*[F.concat(F.lit(prefix), F.col(c).cast("string"))
                      for prefix, c in zip(REPORT_LINES, ("total", "worst", "likely", "best"))])
    return (values.select("portfolio_id", F.posexplode(texts).alias("pos", "line"))
            .select("portfolio_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
