"""Scenario tables: weighted returns per holding-day and per portfolio-day.

``returns`` is any table with ``symbol``, ``date`` and ``pct_change``
(percent; 1.5 means 1.5%), such as parsed returns files or the daily
returns of current quotes.  ``weights`` has ``portfolio_id``, ``symbol``,
``weight`` and ``n``, the number of weighted symbols of the fund.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbands.functions.scalars import to_basis_points
from riskbands.operators.day_matrix import fund_gaps, fund_series, series_rows
from riskbands.operators.materialize import lookup_join, materialize


def fund_partitions(df: DataFrame) -> int:
    """Partition count for per-fund work: the larger of the cluster's cores and
    ``spark.sql.shuffle.partitions``."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread_by_fund(weights: DataFrame) -> DataFrame:
    """Hash-partition a per-holding table by ``portfolio_id``.

    Joining holdings to their symbols' history multiplies every row by the
    number of trading days, so the holdings side must be spread before the
    join rather than left in the few partitions its small input suggests.
    The partition count is explicit, so adaptive execution keeps it; the
    partitioning then carries through the broadcast join into the per-fund
    aggregation, numbering window and percentiles without another shuffle.
    """
    return weights.repartition(fund_partitions(weights), "portfolio_id")


def symbol_days(returns: DataFrame) -> DataFrame:
    """``symbol, date, pct_sum``: each (symbol, date) once, repeated rows adding up.

    Collapsing copies before any portfolio is attached keeps the later
    joins one row per (holding, day).
    """
    return returns.groupBy("symbol", "date").agg(F.sum("pct_change").alias("pct_sum"))


def history(returns: DataFrame) -> DataFrame:
    """``symbol_days`` materialised once, for the joins that fan it out to funds."""
    return materialize(symbol_days(returns))


HISTORY_HOLDINGS = 20_000  # that one task joins to their histories


def with_history(holdings: DataFrame, days: DataFrame) -> DataFrame:
    """Join a per-holding table to the rows of its symbols' history.

    A symbol's rows travel as one array and are unfolded after the join.  The
    more holdings a symbol has, the more copies of its array there are, each for
    a like number of holdings, so no task grows with the popularity of a symbol.
    Holdings that are alike lie together, and so do their repeated values,
    which column files store in little room.
    """
    histories = days.groupBy("symbol").agg(F.collect_list(F.struct(*[c for c in days.columns if c != "symbol"])).alias("_days"))
    counts = materialize(holdings.groupBy("symbol").agg(F.count("*").alias("_held")))
    places = counts.select("symbol", F.ceil(4 * F.col("_held") / HISTORY_HOLDINGS).alias("_places"))
    tasks = max(fund_partitions(holdings), math.ceil((counts.agg(F.sum("_held")).first()[0] or 0) / HISTORY_HOLDINGS))
    copies = (histories.join(places, "symbol").withColumn("_place", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_places") - 1)))
              .drop("_places").repartition(tasks, "symbol", "_place"))
    dealt = (lookup_join(holdings, places, ["symbol"]).withColumn("_place", F.pmod(F.xxhash64("portfolio_id"), "_places")).drop("_places")
             .repartition(tasks, "symbol", "_place").sortWithinPartitions("symbol", "_place", "weight"))
    return dealt.join(copies, ["symbol", "_place"]).select(*holdings.columns, F.inline("_days"))


def attach_weights(returns: DataFrame, weights: DataFrame) -> DataFrame:
    """Every return row of a held symbol with that symbol's weight in each fund holding it.

    Symbols a fund does not hold are skipped for it; repeated rows stay
    repeated.
    """
    rows = materialize(returns.select("date", "symbol", "pct_change"))
    return (with_history(weights.select("portfolio_id", "symbol", "weight"), rows)
            .select("portfolio_id", "date", "symbol", "pct_change", "weight"))


def symbol_contributions(returns: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted return of each held symbol on each of its dates.

    One row per (portfolio_id, symbol, date) with a return row:
    ``contribution = pct * weight`` summed over the pair's rows, and
    ``bps = ceil(round(contribution * 100, 6))``.
    """
    contribution = F.col("pct_sum") * F.col("weight")
    return (with_history(weights.select("portfolio_id", "symbol", "weight"), history(returns))
            .select("portfolio_id", "symbol", "date", contribution.alias("contribution"),
                    to_basis_points(contribution).alias("bps")))


def portfolio_days(returns: DataFrame, weights: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Weighted daily return of each fund on its complete dates.

    A date is complete for a fund when every one of its ``n`` weighted
    symbols has a return row that day; repeated rows of one symbol never
    make up for a missing one.  One row per (portfolio_id, date) complete:
    ``pct = sum(pct * weight)`` and ``bps = ceil(round(pct * 100, 6))``.
    ``days`` is the materialised history when the caller already has it.
    """
    series = fund_series(history(returns) if days is None else days, weights)
    return series_rows(series).select("portfolio_id", "date", "pct", to_basis_points("pct").alias("bps"))


WORD_DAYS = 64  # dates in one word of a bitmap


def date_bitmaps(returns: DataFrame) -> DataFrame:
    """``symbol, word, dates``: the dates with a return row as bits, 64 dates a word."""
    day = F.unix_date("date")
    return returns.groupBy("symbol", F.floor(day / WORD_DAYS).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(day, F.lit(WORD_DAYS)))).alias("dates"))


def bitmap_dates(word: Column, bits: Column) -> Column:
    """The dates of a word of a bitmap, as an array."""
    set_ = F.filter(F.sequence(F.lit(0), F.lit(WORD_DAYS - 1)), lambda i: F.call_function("getbit", bits, i) == 1)
    return F.transform(set_, lambda i: F.date_from_unix_date(word * WORD_DAYS + i))


def complete_dates(returns: DataFrame, weights: DataFrame) -> DataFrame:
    """``portfolio_id, date`` of each date on which every holding has a return.

    A fund's dates are the bitwise AND of its symbols' bitmaps, so a holding
    moves a few words rather than a row per day.
    """
    held = lookup_join(spread_by_fund(weights.select("portfolio_id", "symbol", "n")), materialize(date_bitmaps(returns)), ["symbol"], salts=16)
    common = (held.groupBy("portfolio_id", "word").agg(F.count("*").alias("held"), F.first("n").alias("n"), F.bit_and("dates").alias("dates"))
              .where((F.col("held") == F.col("n")) & (F.col("dates") != 0)))
    return common.select("portfolio_id", F.explode(bitmap_dates(F.col("word"), F.col("dates"))).alias("date"))


def history_gaps(returns: DataFrame, holdings: DataFrame) -> DataFrame:
    """``portfolio_id, symbol, complete_days, missing_days, blocked_days``: what each holding costs its fund's history.

    A fund's candidate dates are those on which any holding has a return.  A
    holding misses those on which it has none, and blocks those on which it
    alone has none.  Symbols without any return miss every candidate date.
    """
    return fund_gaps(history(returns), holdings)
