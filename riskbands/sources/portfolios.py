"""Fund configs and dollar lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbands.functions.scalars import strip_blank


def holdings_table(portfolios: DataFrame) -> DataFrame:
    """One row per distinct holding of each fund config.

    ``ticker_list`` is split on commas; entries are trimmed, empty ones
    dropped and repeats collapsed; case matters.  ``n`` is the number of
    distinct holdings (the configured stock count is not trusted).  A fund
    with no holdings gives no row.  Each config row is cleaned on its own,
    so the operator needs no shuffle.

    Columns: portfolio_id, symbol, total, n.
    """
    entries = F.split(F.col("ticker_list"), ",", -1)
    symbols = F.array_distinct(
        F.filter(F.transform(entries, lambda e: strip_blank(e)), lambda e: e != ""))
    return (portfolios
            .select("portfolio_id", "total", symbols.alias("symbols"))
            .where(F.size("symbols") > 0)
            .select("portfolio_id", F.explode("symbols").alias("symbol"), "total",
                    F.size("symbols").cast("bigint").alias("n")))
