"""Dollar allocation, weights and the one-step rebalance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbands.operators.materialize import lookup_join


def equal_allocation(holdings: DataFrame) -> DataFrame:
    """Split each fund equally: ``amount = total / n``, ``weight = amount / total``."""
    amount = F.col("total") / F.col("n")
    return holdings.select(
        "portfolio_id", "symbol", "total", amount.alias("amount"),
        F.try_divide(amount, F.col("total")).alias("weight"))


def equal_weights(holdings: DataFrame) -> DataFrame:
    """``portfolio_id, symbol, weight = 1/n, n`` for the resampling passes."""
    return holdings.select("portfolio_id", "symbol", (F.lit(1.0) / F.col("n")).alias("weight"), "n")


def amounts_to_weights(positions: DataFrame, portfolios: DataFrame) -> DataFrame:
    """One weight per (fund, symbol) from dollar lots.

    Copies of a lot (same ``position_id``) count once; null amounts are
    ignored and pairs whose lots are all null are left out; lots of funds
    without a config row are dropped.  ``weight = amount / total``, the
    divisor being the fund size, so weights need not sum to 1.  Lots are
    shuffled once, by fund, which serves both aggregations, the join and
    later steps per fund.
    """
    lots = (positions.where(F.col("amount").isNotNull()).select("portfolio_id", "symbol", "position_id", "amount").repartition("portfolio_id")
            .groupBy("portfolio_id", "symbol", "position_id").agg(F.max("amount").alias("amount")))
    held = lots.groupBy("portfolio_id", "symbol").agg(F.sum("amount").alias("amount"))
    funds = portfolios.select("portfolio_id", "total")
    return held.join(funds, "portfolio_id").select(
        "portfolio_id", "symbol", "total", "amount", part_of_fund().alias("weight"))


def part_of_fund() -> Column:
    """The weight of a dollar amount: its part of the fund size."""
    return F.try_divide(F.col("amount"), F.col("total"))


def position_weights(weights: DataFrame) -> DataFrame:
    """Add ``n``, the number of weighted symbols per fund, to a weights table."""
    return weights.withColumn("n", F.count("*").over(Window.partitionBy("portfolio_id")))


def loss_symbols(bands: DataFrame) -> DataFrame:
    """Holdings whose median outcome is flat or negative (``p50 <= 0``)."""
    return bands.where(F.col("p50") <= 0).select("portfolio_id", "symbol", "p50")


def gain_symbols(bands: DataFrame) -> DataFrame:
    """Holdings whose median outcome is positive (``p50 > 0``)."""
    return bands.where(F.col("p50") > 0).select("portfolio_id", "symbol", "p50")


def with_medians(bands: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add each holding's median ``p50``; a holding without a band fails the job, naming it."""
    joined = holdings.join(bands.select("portfolio_id", "symbol", "p50"), ["portfolio_id", "symbol"], "left")
    missing = F.raise_error(F.concat(F.lit("holding "), F.col("symbol"), F.lit(" of portfolio "),
                                     F.col("portfolio_id").cast("string"), F.lit(" has no band")))
    return joined.withColumn("p50", F.coalesce("p50", missing.cast("double")))


def rebalance_lots(bands: DataFrame, weights: DataFrame) -> DataFrame:
    """Halve losers once and share the freed money equally among gainers, from any weights.

    ``weights`` has ``portfolio_id, symbol, total, weight``.  A loser keeps
    half its weight; the halves freed in a fund go to its gainers in equal
    parts, or earn nothing if there is none.

    Columns: portfolio_id, symbol, total, is_loss, weight, amount, n.
    """
    fund = Window.partitionBy("portfolio_id")
    loses = F.col("p50") <= 0
    freed = F.coalesce(F.sum(F.when(loses, F.col("weight") / 2)).over(fund), F.lit(0.0))
    gainers = F.count_if(~loses).over(fund)
    return (with_medians(bands, weights).withColumn("_share", F.try_divide(freed, gainers)).withColumn("n", F.count("*").over(fund))
            .withColumn("weight", F.when(loses, F.col("weight") / 2).otherwise(F.col("weight") + F.col("_share")))
            .select("portfolio_id", "symbol", "total", loses.alias("is_loss"), "weight",
                    (F.col("weight") * F.col("total")).alias("amount"), "n"))


def rebalance_orders(bands: DataFrame, weights: DataFrame, prices: DataFrame) -> DataFrame:
    """What to trade to rebalance once: half of every loser is sold, the money buys equal parts of the gainers.

    ``weights`` has ``portfolio_id, symbol, amount`` and ``prices`` has
    ``symbol, price_date, price``.  ``trade`` is in dollars, negative to
    sell; without a gainer the money stays in cash.  Symbols without a price
    have null shares.

    Columns: portfolio_id, symbol, amount, trade, price_date, price, shares.
    """
    fund = Window.partitionBy("portfolio_id")
    loses = F.col("p50") <= 0
    freed = F.coalesce(F.sum(F.when(loses, F.col("amount") / 2)).over(fund), F.lit(0.0))
    bought = F.try_divide(freed, F.count_if(~loses).over(fund))
    orders = (with_medians(bands, weights).withColumn("_bought", bought)
              .select("portfolio_id", "symbol", "amount", F.when(loses, -F.col("amount") / 2).otherwise(F.col("_bought")).alias("trade")))
    return (lookup_join(orders, prices, ["symbol"], "left", salts=16)
            .select("portfolio_id", "symbol", "amount", "trade", "price_date", "price", (F.col("trade") / F.col("price")).alias("shares")))


def rebalance(bands: DataFrame, holdings: DataFrame) -> DataFrame:
    """Halve losers once and share the freed money equally among gainers.

    With ``L`` losers among ``n`` holdings, a loser gets weight ``1/(2n)``
    and a gainer ``(1 - L/(2n)) / (n - L)``; ``amount = weight * total``.
    Weights are never renormalised: with no loser they stay ``1/n``, and if
    all lose they sum to 0.5.  ``L`` is a window count per fund.

    Columns: portfolio_id, symbol, is_loss, weight, amount.
    """
    joined = with_medians(bands, holdings)
    losers = F.count_if(F.col("p50") <= 0).over(Window.partitionBy("portfolio_id"))
    n = F.col("n")
    lose_weight = F.lit(1.0) / (F.lit(2) * n)
    gain_weight = F.try_divide(F.lit(1.0) - F.col("L") / (F.lit(2) * n), n - F.col("L"))
    return (joined.withColumn("L", losers)
            .withColumn("is_loss", F.col("p50") <= 0)
            .withColumn("weight", F.when(F.col("is_loss"), lose_weight).otherwise(gain_weight))
            .select("portfolio_id", "symbol", "is_loss", "weight",
                    (F.col("weight") * F.col("total")).alias("amount"), "n"))


def combine_allocations(bands: DataFrame, holdings: DataFrame) -> DataFrame:
    """Reduced loser and increased gainer allocations as one table, from one pass over the bands.

    Losers get ``amount = total / (2n)``, gainers
    ``amount = total * (1 - L/(2n)) / (n - L)``, and each row's
    ``weight = amount / total``.
    """
    losers = F.count_if(F.col("p50") <= 0).over(Window.partitionBy("portfolio_id"))
    n, total = F.col("n"), F.col("total")
    amount = F.when(F.col("p50") <= 0, total / (F.lit(2) * n)).otherwise(
        F.try_divide(total * (F.lit(1.0) - F.col("L") / (F.lit(2) * n)), n - F.col("L")))
    return (with_medians(bands, holdings).withColumn("L", losers).withColumn("amount", amount)
            .select("portfolio_id", "symbol", "amount", F.try_divide(F.col("amount"), total).alias("weight")))
