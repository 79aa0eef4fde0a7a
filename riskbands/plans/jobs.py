"""Jobs over a folder of tables, one ``<name>.parquet`` per table.

Each job takes a Spark session and the folder, reads the tables it needs
by name and returns its result as a DataFrame:

* ``quotes``: landed quote rows with ``source_file`` and ``loaded_at``.
* ``return_lines``: raw lines of returns files (``path, line_no, line``).
* ``portfolios``: fund configs (``portfolio_id, total, ticker_list``).
* ``positions``: dollar lots (``position_id, portfolio_id, symbol, amount``).

Jobs that write files put them in a new folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbands.operators import allocation, quotes, scenarios
from riskbands.functions.scalars import to_basis_points as bps_of
from riskbands.operators.materialize import lookup_join, materialize
from riskbands.operators.resample import DEFAULT_TRIALS, poisson_counts
from riskbands.plans import backtests, risk
from riskbands.session import new_work_dir
from riskbands.sources.portfolios import holdings_table as parse_holdings
from riskbands.sources.quote_files import TAGGED_QUOTE_COLUMNS, parse_quote_texts, tag_quote_symbols
from riskbands.sources.report import write_report
from riskbands.sources.returns_files import (
    RETURNS_COLUMNS,
    classify_return_lines,
    parse_return_lines,
    read_returns_csv as scan_returns_csv,
    write_returns_csv as write_returns_files,
)
from riskbands.streaming.quotes_stream import read_current_quotes, upsert_quotes
from riskbands.tables import read_table

# Dates of the quote selection job, both included.
SELECT_START = "2024-04-01"
SELECT_END = "2024-06-30"

# Day on which the backtest of rebalancing trades.
REBALANCING_DATE = "2024-07-01"


# -- shared inputs ----------------------------------------------------------

def returns_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_return_lines(read_table(spark, tables_dir, "return_lines"))


def holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_holdings(read_table(spark, tables_dir, "portfolios"))


def tagged_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_quote_symbols(read_table(spark, tables_dir, "quotes"))


def quote_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quotes.daily_returns(quotes.current_quotes(tagged_quotes(spark, tables_dir)))


def equal_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocation.equal_weights(holdings(spark, tables_dir))


def position_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of dollar lots, added up once for all steps that read them; weights follow from the stored amounts."""
    weights = allocation.amounts_to_weights(read_table(spark, tables_dir, "positions"),
                                            read_table(spark, tables_dir, "portfolios"))
    return materialize(allocation.position_weights(weights).drop("weight")).withColumn("weight", allocation.part_of_fund())


def held_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of dollar lots, without funds whose size is 0."""
    return position_weights(spark, tables_dir).where(F.col("weight").isNotNull())


# -- quotes -----------------------------------------------------------------

def read_quotes_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed quote rows tagged with the symbol of their file."""
    return tagged_quotes(spark, tables_dir).select(*TAGGED_QUOTE_COLUMNS)


def load_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed quotes into a table of current quotes, the latest landing winning, and read it."""
    table = f"{new_work_dir(spark, 'current-quotes')}/table"
    upsert_quotes(read_table(spark, tables_dir, "quotes"), table, 0)
    return read_current_quotes(spark, table)


def load_quote_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quotes from whole quote files, whatever the order of their columns."""
    tagged = tag_quote_symbols(parse_quote_texts(read_table(spark, tables_dir, "quote_files")))
    return (quotes.current_quotes(tagged).withColumnRenamed("source_file", "path")
            .select("symbol", "date", "open", "high", "low", "close", "volume", "adj_close", "loaded_at", "path"))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily percent change of each symbol's filled close."""
    return quote_returns(spark, tables_dir)


def prepare_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the returns files of the current quotes, one per symbol, and read them back."""
    rows = quotes.returns_file_rows(quotes.current_quotes(tagged_quotes(spark, tables_dir)))
    out = new_work_dir(spark, "returns-files")
    write_returns_files(rows, out)
    return scan_returns_csv(spark, out).select(*RETURNS_COLUMNS)


def select_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed quotes of held symbols from 2024-04-01 to 2024-06-30."""
    return quotes.select_quotes(tagged_quotes(spark, tables_dir), holdings(spark, tables_dir),
                                SELECT_START, SELECT_END)


# -- returns files ----------------------------------------------------------

def read_returns_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the data lines of the returns files."""
    return returns_rows(spark, tables_dir)


def write_returns_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the returns files as one CSV output per symbol and read them back."""
    rows = returns_rows(spark, tables_dir).select(*RETURNS_COLUMNS)
    out = new_work_dir(spark, "returns-files")
    write_returns_files(rows, out)
    return scan_returns_csv(spark, out).select(*RETURNS_COLUMNS)


def quarantine_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort lines from outside into a returns table and a table of malformed lines, and list their faults."""
    out = new_work_dir(spark, "received-returns")
    lines = materialize(classify_return_lines(read_table(spark, tables_dir, "received_lines")))
    lines.where("fault IS NULL").select(*RETURNS_COLUMNS).write.parquet(f"{out}/returns")
    lines.where("fault IS NOT NULL").select("path", "line_no", "line", "fault").write.parquet(f"{out}/malformed")
    return lines.select("path", "line_no", "fault", "date", "symbol", "pct_change")


def to_basis_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each return row rounded up to whole basis points."""
    rows = returns_rows(spark, tables_dir)
    return rows.select("path", "line_no", "symbol", "date", "pct_change",
                       bps_of("pct_change").alias("bps"))


# -- allocation -------------------------------------------------------------

def holdings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct holding of each fund config."""
    return holdings(spark, tables_dir)


def equal_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal dollar split of each fund between its holdings."""
    return allocation.equal_allocation(holdings(spark, tables_dir))


def amounts_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weight per (fund, symbol) from the funds' dollar lots."""
    return allocation.amounts_to_weights(read_table(spark, tables_dir, "positions"),
                                         read_table(spark, tables_dir, "portfolios"))


# -- scenarios --------------------------------------------------------------

def attach_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every return row of a held symbol with its equal weight in each fund."""
    return scenarios.attach_weights(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))


def symbol_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted return of each held symbol on each of its dates."""
    return scenarios.symbol_contributions(returns_rows(spark, tables_dir),
                                          equal_weights(spark, tables_dir))


def complete_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which every holding of a fund has a return."""
    return scenarios.complete_dates(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days that each holding's missing returns take from its fund's history."""
    return scenarios.history_gaps(returns_rows(spark, tables_dir), holdings(spark, tables_dir))


def portfolio_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return of each equally weighted fund on its complete dates."""
    return scenarios.portfolio_days(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))


def scenario_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenario counts of both passes per fund, and the implied sampling rates."""
    rows = returns_rows(spark, tables_dir)
    weights = equal_weights(spark, tables_dir)
    days = scenarios.history(rows)
    counts = days.groupBy("symbol").agg(F.count("*").alias("cnt"))
    per_symbol = (lookup_join(weights, materialize(counts), ["symbol"], "left", salts=16).groupBy("portfolio_id")
                  .agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("symbol_scenarios")))
    per_day = (scenarios.portfolio_days(rows, weights, days).groupBy("portfolio_id")
               .agg(F.count("*").alias("day_scenarios")))
    trials = F.lit(float(DEFAULT_TRIALS))
    return (per_symbol.join(per_day, "portfolio_id", "left")
            .select("portfolio_id", "symbol_scenarios",
                    F.coalesce(F.col("day_scenarios"), F.lit(0)).cast("bigint").alias("day_scenarios"))
            .withColumn("symbol_rate", F.try_divide(trials, F.nullif(F.col("symbol_scenarios"), F.lit(0))))
            .withColumn("day_rate", F.try_divide(trials, F.nullif(F.col("day_scenarios"), F.lit(0)))))


def bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a million reproducible trials pick each complete date of a fund."""
    return risk.bootstrap(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))


# -- resampling passes ------------------------------------------------------

def symbol_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass one on equal weights: a band per holding."""
    return risk.symbol_risk(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))


def loss_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings whose pass-one median is flat or negative."""
    return allocation.loss_symbols(symbol_risk(spark, tables_dir))


def gain_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings whose pass-one median is positive."""
    return allocation.gain_symbols(symbol_risk(spark, tables_dir))


def rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New weights after halving losers once."""
    weights = risk.rebalanced_weights(returns_rows(spark, tables_dir), holdings(spark, tables_dir))
    return weights.select("portfolio_id", "symbol", "is_loss", "weight", "amount")


def combine_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loser and gainer allocations as one table."""
    return allocation.combine_allocations(symbol_risk(spark, tables_dir), holdings(spark, tables_dir))


def portfolio_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass two on equal weights: a band per fund."""
    return risk.portfolio_risk(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))


def scenario_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst, most likely and best dollar value of each equally weighted fund."""
    bands = portfolio_risk(spark, tables_dir)
    return risk.scenario_values(bands, risk.fund_totals(holdings(spark, tables_dir)))


def rebalanced_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole risk job per fund from returns files."""
    return risk.rebalanced_risk(returns_rows(spark, tables_dir), holdings(spark, tables_dir))


def write_risk_report(spark: SparkSession, returns_path: str | list[str], portfolios: DataFrame, out_dir: str) -> DataFrame:
    """The whole risk job from returns files to a text report in the new folder ``out_dir``.

    ``portfolios`` has ``portfolio_id, total, ticker_list``.  The report's
    lines, four per fund, are computed once, written, and returned.  Fails
    on a malformed returns line, on a held symbol without history, and if
    ``out_dir`` exists.
    """
    return _report(risk.rebalanced_risk(scan_returns_csv(spark, returns_path), parse_holdings(portfolios)), out_dir)


def _report(values: DataFrame, out_dir: str) -> DataFrame:
    lines = materialize(risk.format_report(values))
    write_report(lines, out_dir)
    return lines


def rebalanced_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-line report per fund; the text is written to a new folder."""
    return _report(rebalanced_risk(spark, tables_dir), new_work_dir(spark, "report"))


def rebalanced_risk_from_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole risk job per fund from landed quotes."""
    return risk.rebalanced_risk(quote_returns(spark, tables_dir), holdings(spark, tables_dir))


def portfolio_risk_from_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass two on equal weights from landed quotes."""
    return risk.portfolio_risk(quote_returns(spark, tables_dir), equal_weights(spark, tables_dir))


def symbol_risk_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of every quoted symbol held alone."""
    return risk.symbol_universe_risk(quote_returns(spark, tables_dir))


def symbol_risk_poisson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass one with Poisson draw counts."""
    return risk.symbol_risk(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir),
                            sampler=poisson_counts)


def portfolio_risk_poisson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass two with Poisson draw counts."""
    return risk.portfolio_risk(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir),
                               sampler=poisson_counts)


def portfolio_risk_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass two on the weights of the funds' dollar lots."""
    return risk.portfolio_risk(returns_rows(spark, tables_dir), position_weights(spark, tables_dir))


def positions_symbol_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass one on the weights of the funds' dollar lots: a band per holding."""
    return risk.symbol_risk(returns_rows(spark, tables_dir), held_weights(spark, tables_dir))


def rebalanced_positions_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole risk job per fund on its actual dollar lots; the new weights are written to a new folder."""
    return risk.rebalanced_lots_risk(returns_rows(spark, tables_dir), held_weights(spark, tables_dir), new_work_dir(spark, "rebalanced-weights"))


def rebalance_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars and shares that each fund must trade to halve its losing lots."""
    weights = held_weights(spark, tables_dir)
    prices = materialize(quotes.latest_prices(quotes.current_quotes(tagged_quotes(spark, tables_dir))))
    return allocation.rebalance_orders(risk.symbol_risk(returns_rows(spark, tables_dir), weights), weights, prices)


def loss_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part of each actual holding in its fund's worst days."""
    return risk.loss_drivers(returns_rows(spark, tables_dir), held_weights(spark, tables_dir))


def positions_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst, most likely and best dollar value of each fund's actual lots."""
    bands = portfolio_risk_positions(spark, tables_dir)
    totals = read_table(spark, tables_dir, "portfolios").select("portfolio_id", "total")
    return risk.scenario_values(bands, totals)


def historical_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain historical band of each equally weighted fund."""
    return risk.historical_bands(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))


def historical_symbol_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain historical band of every symbol in the returns files."""
    return risk.historical_symbol_bands(returns_rows(spark, tables_dir))


def recent_days_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of each fund's actual holdings when recent days are likelier to come again."""
    return risk.recent_days_risk(returns_rows(spark, tables_dir), held_weights(spark, tables_dir))


def ten_day_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst, most likely and best dollar value of each fund's actual lots after ten trading days."""
    return risk.horizon_risk(returns_rows(spark, tables_dir), held_weights(spark, tables_dir), days=10)


# -- backtests --------------------------------------------------------------

def backtest_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each equally weighted fund broke its forecast from the days before."""
    return backtests.backtest_bands(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))


def backtest_rebalancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each fund would be worth with and without halving its losers on 2024-07-01."""
    return backtests.backtest_rebalancing(returns_rows(spark, tables_dir), holdings(spark, tables_dir), REBALANCING_DATE)


def rolling_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of each equally weighted fund over its latest 60 complete dates, day by day."""
    return backtests.rolling_bands(returns_rows(spark, tables_dir), equal_weights(spark, tables_dir))
