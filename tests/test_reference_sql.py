"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from riskbands.plans import jobs
from riskbands.plans import reference_sql as R

CASES = {
    "read_quotes_csv": R.READ_QUOTES_CSV_SQL,
    "load_quotes": R.LOAD_QUOTES_SQL,
    "daily_returns": R.DAILY_RETURNS_SQL,
    "prepare_returns": R.PREPARE_RETURNS_SQL,
    "select_quotes": R.SELECT_QUOTES_SQL,
    "read_returns_csv": R.READ_RETURNS_CSV_SQL,
    "write_returns_csv": R.WRITE_RETURNS_CSV_SQL,
    "to_basis_points": R.TO_BASIS_POINTS_SQL,
    "holdings_table": R.HOLDINGS_TABLE_SQL,
    "equal_allocation": R.EQUAL_ALLOCATION_SQL,
    "amounts_to_weights": R.AMOUNTS_TO_WEIGHTS_SQL,
    "attach_weights": R.ATTACH_WEIGHTS_SQL,
    "symbol_contributions": R.SYMBOL_CONTRIBUTIONS_SQL,
    "complete_dates": R.COMPLETE_DATES_SQL,
    "portfolio_returns": R.PORTFOLIO_RETURNS_SQL,
    "scenario_counts": R.SCENARIO_COUNTS_SQL,
    "bootstrap": R.BOOTSTRAP_SQL,
    "symbol_risk": R.SYMBOL_RISK_SQL,
    "loss_symbols": R.LOSS_SYMBOLS_SQL,
    "gain_symbols": R.GAIN_SYMBOLS_SQL,
    "rebalance": R.REBALANCE_SQL,
    "combine_allocations": R.COMBINE_ALLOCATIONS_SQL,
    "portfolio_risk": R.PORTFOLIO_RISK_SQL,
    "scenario_values": R.SCENARIO_VALUES_SQL,
    "rebalanced_risk": R.REBALANCED_RISK_SQL,
    "rebalanced_risk_report": R.REBALANCED_RISK_REPORT_SQL,
    "portfolio_risk_positions": R.PORTFOLIO_RISK_POSITIONS_SQL,
    "positions_symbol_risk": R.POSITIONS_SYMBOL_RISK_SQL,
    "rebalanced_positions_risk": R.REBALANCED_POSITIONS_RISK_SQL,
    "loss_drivers": R.LOSS_DRIVERS_SQL,
    "positions_value_at_risk": R.POSITIONS_VALUE_AT_RISK_SQL,
    "historical_bands": R.HISTORICAL_BANDS_SQL,
    "historical_symbol_bands": R.HISTORICAL_SYMBOL_BANDS_SQL,
    "portfolio_risk_from_quotes": R.PORTFOLIO_RISK_FROM_QUOTES_SQL,
    "rebalanced_risk_from_quotes": R.REBALANCED_RISK_FROM_QUOTES_SQL,
    "symbol_risk_universe": R.SYMBOL_RISK_UNIVERSE_SQL,
    "backtest_bands": R.BACKTEST_BANDS_SQL,
    "backtest_rebalancing": R.BACKTEST_REBALANCING_SQL,
    "rolling_bands": R.ROLLING_BANDS_SQL,
    "history_gaps": R.HISTORY_GAPS_SQL,
    "rebalance_orders": R.REBALANCE_ORDERS_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected):
    got, expected = _rows(got), _rows(expected)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("quotes", "return_lines", "portfolios", "positions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    rel = _duck(small_tables).execute(CASES[name])
    assert df.columns == [c[0] for c in rel.description]
    assert_same_rows(df.collect(), rel.fetchall())


@pytest.mark.parametrize("name", ["load_quotes", "daily_returns", "amounts_to_weights", "holdings_table",
                                  "portfolio_risk", "positions_value_at_risk"])
def test_odd_tables(spark, tables_root, name):
    folder = os.path.join(tables_root, "..", "odd") if not os.path.isdir(os.path.join(tables_root, "odd")) \
        else os.path.join(tables_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scales")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df.collect(), _duck(folder).execute(CASES[name]).fetchall())
