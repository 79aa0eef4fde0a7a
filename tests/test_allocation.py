from riskbands.operators.allocation import (
    amounts_to_weights,
    combine_allocations,
    equal_allocation,
    gain_symbols,
    loss_symbols,
    position_weights,
    rebalance,
)
from riskbands.sources.portfolios import holdings_table


def test_holdings_clean_dirty_lists(spark):
    # Made-up fund configs with spaces, repeats, empty entries and blank lists.
    df = spark.createDataFrame([(1, 100000, 3, " AAA ,BBB,,AAA, ccc,"), (2, 5000, 2, " , ,"), (3, 10, 1, "ZZZ")],
                               "portfolio_id bigint, total bigint, number_of_stocks int, ticker_list string")
    rows = sorted(map(tuple, holdings_table(df).collect()))
    assert rows == [(1, "AAA", 100000, 3), (1, "BBB", 100000, 3), (1, "ccc", 100000, 3), (3, "ZZZ", 10, 1)]
    shuffled = spark.createDataFrame([(1, 100000, 3, "ccc,BBB ,  AAA")], "portfolio_id bigint, total bigint, number_of_stocks int, ticker_list string")
    assert sorted(map(tuple, holdings_table(shuffled).collect())) == rows[:3]


def test_equal_allocation_sums(spark):
    df = spark.createDataFrame([(1, 100000, 3, "A,B,C")], "portfolio_id bigint, total bigint, number_of_stocks int, ticker_list string")
    rows = equal_allocation(holdings_table(df)).collect()
    assert abs(sum(r.amount for r in rows) - 100000) < 1e-6
    assert abs(sum(r.weight for r in rows) - 1) < 1e-12


def test_amounts_to_weights(spark):
    positions = spark.createDataFrame(
        [(10, 1, "MSI", 500.0), (10, 1, "MSI", 500.0), (11, 1, "AAPL", 250.0), (12, 1, "AAPL", 250.0),
         (13, 1, "NUL", None), (14, 9, "ORPH", 1.0)],
        "position_id bigint, portfolio_id bigint, symbol string, amount double")
    portfolios = spark.createDataFrame([(1, 1000, 2, "MSI,AAPL")], "portfolio_id bigint, total bigint, number_of_stocks int, ticker_list string")
    rows = sorted(map(tuple, amounts_to_weights(positions, portfolios).collect()))
    assert rows == [(1, "AAPL", 1000, 500.0, 0.5), (1, "MSI", 1000, 500.0, 0.5)]


def test_lots_are_shuffled_once_for_all_steps_per_fund(spark):
    positions = spark.createDataFrame([(10, 1, "MSI", 500.0), (11, 2, "MSI", 250.0), (12, 2, "AAPL", 250.0)],
                                      "position_id bigint, portfolio_id bigint, symbol string, amount double")
    portfolios = spark.createDataFrame([(1, 1000), (2, 1000)], "portfolio_id bigint, total bigint")
    weights = position_weights(amounts_to_weights(positions, portfolios))
    assert weights._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # one of lots, one of funds
    assert sorted((r.portfolio_id, r.symbol, r.weight, r.n) for r in weights.collect()) == [(1, "MSI", 0.5, 1), (2, "AAPL", 0.25, 2), (2, "MSI", 0.25, 2)]


def _bands(spark, medians):
    return spark.createDataFrame([(1, s, -1.0, m, 1.0) for s, m in medians],
                                 "portfolio_id bigint, symbol string, p05 double, p50 double, p95 double")


def _holdings(spark, symbols, total=100000):
    df = spark.createDataFrame([(1, total, len(symbols), ",".join(symbols))],
                               "portfolio_id bigint, total bigint, number_of_stocks int, ticker_list string")
    return holdings_table(df)


def test_loss_and_gain_split(spark):
    bands = _bands(spark, [("AAPL", 0.2), ("OIL", -0.1), ("GE", 0.0)])
    assert sorted(r.symbol for r in loss_symbols(bands).collect()) == ["GE", "OIL"]
    assert [r.symbol for r in gain_symbols(bands).collect()] == ["AAPL"]


def test_rebalance_weights(spark):
    symbols = ["A", "B", "C", "D"]
    for losers, gain_weight in [(0, 0.25), (1, 7 / 24), (2, 3 / 8), (4, None)]:
        medians = [(s, -0.1 if i < losers else 0.3) for i, s in enumerate(symbols)]
        rows = {r.symbol: r for r in rebalance(_bands(spark, medians), _holdings(spark, symbols)).collect()}
        for i, s in enumerate(symbols):
            expected = 1 / 8 if i < losers else gain_weight
            assert abs(rows[s].weight - expected) < 1e-12
            assert abs(rows[s].amount - expected * 100000) < 1e-6
        total = sum(r.weight for r in rows.values())
        assert abs(total - (0.5 if losers == 4 else 1.0)) < 1e-12
        combined = {r.symbol: r for r in combine_allocations(_bands(spark, medians), _holdings(spark, symbols)).collect()}
        assert set(combined) == set(symbols)
        assert all(abs(combined[s].weight - rows[s].weight) < 1e-12 for s in symbols)
