"""Reference SQL (DuckDB dialect) stating what each risk job returns.

Each constant is one query over the tables registered as views under
their own names (``quotes``, ``return_lines``, ``portfolios``,
``positions``).  The SQL follows the definitions literally and simply --
row-level sums, one global numbering of scenarios, one row per trial --
so comparing it with the Spark jobs checks their shortcuts (pre-summed
copies, per-symbol offsets, draw counts used as percentile frequencies,
the fast basis-point rounding).  It is a test aid, not part of the jobs.
"""

from __future__ import annotations

TRIALS = 1_000_000
SEED = 42


def _t(expr: str) -> str:
    """Trim white space, carriage returns included."""
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _bps(expr: str) -> str:
    return f"CAST(ceil(round(({expr}) * 100, 6)) AS BIGINT)"


RETURN_ROWS_CTE = f"""
ret_split AS (
  SELECT path, line_no, string_split(line, ',') AS f
  FROM return_lines
  WHERE {_t("split_part(line, ',', 1)")} <> 'Date'),
ret AS (
  SELECT path, line_no,
    CAST({_t("f[1]")} AS DATE) AS date,
    CAST(NULLIF({_t("f[2]")}, '') AS DOUBLE) AS high,
    CAST(NULLIF({_t("f[3]")}, '') AS DOUBLE) AS low,
    CAST(NULLIF({_t("f[4]")}, '') AS DOUBLE) AS open,
    CAST(NULLIF({_t("f[5]")}, '') AS DOUBLE) AS close,
    CAST(NULLIF({_t("f[6]")}, '') AS BIGINT) AS volume,
    CAST(NULLIF({_t("f[7]")}, '') AS DOUBLE) AS adj_close,
    {_t("f[8]")} AS symbol,
    CAST({_t("f[9]")} AS DOUBLE) AS pct_change
  FROM ret_split)"""

HOLDINGS_CTE = f"""
hold_entries AS (
  SELECT portfolio_id, total, unnest(string_split(ticker_list, ',')) AS e FROM portfolios),
hold AS (
  SELECT DISTINCT portfolio_id, total, {_t("e")} AS symbol FROM hold_entries
  WHERE {_t("e")} <> ''),
hold_n AS (SELECT portfolio_id, count(*) AS n FROM hold GROUP BY portfolio_id),
w AS (
  SELECT h.portfolio_id, h.symbol, h.total, hn.n, 1.0::DOUBLE / hn.n AS weight
  FROM hold h JOIN hold_n hn USING (portfolio_id))"""

TAGGED_QUOTES_CTE = """
tagged AS (
  SELECT source_file,
    regexp_replace(regexp_extract(source_file, '[^/]*$'), '\\.csv$', '') AS symbol,
    date, open, high, low, close, volume, adj_close, loaded_at
  FROM quotes)"""

CURRENT_QUOTES_CTE = TAGGED_QUOTES_CTE + """,
cur AS (
  SELECT symbol, date, open, high, low, close, volume, adj_close, loaded_at, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                     ORDER BY loaded_at DESC, source_file DESC) AS rn
        FROM tagged)
  WHERE rn = 1)"""

QUOTE_RETURNS_CTE = CURRENT_QUOTES_CTE + """,
filled AS (
  SELECT *, last_value(CASE WHEN isnan(close) THEN NULL ELSE close END IGNORE NULLS)
              OVER (PARTITION BY symbol ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc
  FROM cur),
qret_all AS (
  SELECT *, (fc / NULLIF(lag(fc) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100 AS pct_change
  FROM filled),
qret AS (SELECT * FROM qret_all WHERE pct_change IS NOT NULL)"""


def _weighted_bands(src: str, keys: list[str], value: str, weight: str | None, name: str) -> str:
    """CTEs ending in ``name``: exact interpolated p05/p50/p95 of ``value`` per key, / 100.

    The interpolation is the one Spark's ``percentile`` uses: position
    ``p * (N - 1)``, ``(ceil - pos) * lower + (pos - floor) * upper``, or the
    lower value itself when the two ranks or values coincide.
    """
    k = ", ".join(keys)
    d = weight if weight else "1"
    return f"""
{name}_agg AS (SELECT {k}, {value} AS v, sum({d}) AS d FROM {src} GROUP BY ALL),
{name}_cum AS (
  SELECT *, sum(d) OVER (PARTITION BY {k} ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
            sum(d) OVER (PARTITION BY {k}) AS big_n
  FROM {name}_agg),
{name}_q AS (
  SELECT DISTINCT {k}, q, CAST(big_n - 1 AS DOUBLE) * q AS pos
  FROM {name}_cum, (VALUES (0.05::DOUBLE), (0.5::DOUBLE), (0.95::DOUBLE)) qs(q)),
{name}_v AS (
  SELECT {", ".join("q." + x for x in keys)}, q.q, q.pos,
    min(c.v) FILTER (WHERE c.c > floor(q.pos)) AS lo_v,
    min(c.v) FILTER (WHERE c.c > ceil(q.pos)) AS hi_v
  FROM {name}_q q JOIN {name}_cum c USING ({k})
  GROUP BY ALL),
{name}_i AS (
  SELECT {k}, q,
    CASE WHEN ceil(pos) = floor(pos) OR lo_v = hi_v THEN lo_v::DOUBLE
         ELSE (ceil(pos) - pos) * lo_v + (pos - floor(pos)) * hi_v END AS val
  FROM {name}_v),
{name} AS (
  SELECT {k},
    max(val) FILTER (WHERE q = 0.05) / 100 AS p05,
    max(val) FILTER (WHERE q = 0.5) / 100 AS p50,
    max(val) FILTER (WHERE q = 0.95) / 100 AS p95
  FROM {name}_i GROUP BY ALL)"""


def _trials(pass_no: int, name: str) -> str:
    return f"""
{name} AS (
  SELECT ('0x' || substr(md5('{SEED}:{pass_no}:' || t), 1, 15))::BIGINT AS h
  FROM range({TRIALS}) r(t))"""


def _draws(numbered: str, pass_no: int, name: str) -> str:
    """One row per trial and distinct m, counted per picked scenario number."""
    return _trials(pass_no, f"{name}_trials") + f""",
{name} AS (
  SELECT ms.m, t.h % ms.m AS idx, count(*) AS draws
  FROM {name}_trials t, (SELECT DISTINCT m FROM {numbered}) ms
  GROUP BY ALL)"""


def _portfolio_days(weights: str, name: str) -> str:
    """Complete dates with ``pct`` and ``bps`` for per-holding weights ``weights(portfolio_id, symbol, weight, n)``."""
    return f"""
{name}_all AS (
  SELECT x.portfolio_id, r.date, count(DISTINCT r.symbol) AS held, max(x.n) AS n,
         sum(r.pct_change * x.weight) AS pct
  FROM {weights} x JOIN ret r USING (symbol) GROUP BY ALL),
{name} AS (
  SELECT portfolio_id, date, pct, {_bps("pct")} AS bps FROM {name}_all WHERE held = n)"""


def _pass_two(weights: str, name: str) -> str:
    """CTEs ending in ``name``: pass-two bands per fund for ``weights``."""
    return _portfolio_days(weights, f"{name}_days") + f""",
{name}_num AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY date) - 1 AS idx,
            count(*) OVER (PARTITION BY portfolio_id) AS m
  FROM {name}_days),""" + _draws(f"{name}_num", 2, f"{name}_draws") + f""",
{name}_drawn AS (
  SELECT n.portfolio_id, n.bps, d.draws FROM {name}_num n JOIN {name}_draws d USING (m, idx)),""" + \
        _weighted_bands(f"{name}_drawn", ["portfolio_id"], "bps", "draws", name)


def _pass_one(name: str, weights: str = "w") -> str:
    """CTEs ending in ``name``: pass-one bands per (fund, symbol) on ``weights``, by default equal ones."""
    return f"""
{name}_sc AS (
  SELECT x.portfolio_id, r.symbol, r.date, sum(r.pct_change * x.weight) AS contribution
  FROM {weights} x JOIN ret r USING (symbol) GROUP BY ALL),
{name}_num AS (
  SELECT *, {_bps("contribution")} AS bps,
    row_number() OVER (PARTITION BY portfolio_id ORDER BY symbol, date) - 1 AS idx,
    count(*) OVER (PARTITION BY portfolio_id) AS m
  FROM {name}_sc),""" + _draws(f"{name}_num", 1, f"{name}_draws") + f""",
{name}_drawn AS (
  SELECT n.portfolio_id, n.symbol, n.bps, d.draws FROM {name}_num n JOIN {name}_draws d USING (m, idx)),""" + \
        _weighted_bands(f"{name}_drawn", ["portfolio_id", "symbol"], "bps", "draws", name)


REBALANCED_WEIGHTS_CTE = _pass_one("bands1") + """,
losers AS (SELECT portfolio_id, count(*) FILTER (WHERE p50 <= 0) AS big_l FROM bands1 GROUP BY ALL),
nw AS (
  SELECT x.portfolio_id, x.symbol, x.total, x.n, b.p50 <= 0 AS is_loss,
    CASE WHEN b.p50 <= 0 THEN 1.0::DOUBLE / (2 * x.n)
         ELSE (1.0::DOUBLE - l.big_l / (2 * x.n)) / (x.n - l.big_l) END AS weight
  FROM w x JOIN bands1 b USING (portfolio_id, symbol) JOIN losers l USING (portfolio_id))"""


def _values(bands: str) -> str:
    return f"""
SELECT b.portfolio_id, t.total,
  CAST(t.total + floor(round(t.total * b.p05 / 100, 6) + 0.5) AS BIGINT) AS worst,
  CAST(t.total + floor(round(t.total * b.p50 / 100, 6) + 0.5) AS BIGINT) AS likely,
  CAST(t.total + floor(round(t.total * b.p95 / 100, 6) + 0.5) AS BIGINT) AS best
FROM {bands} b JOIN (SELECT DISTINCT portfolio_id, total FROM hold) t USING (portfolio_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# -- quotes ------------------------------------------------------------------

READ_QUOTES_CSV_SQL = _with(TAGGED_QUOTES_CTE) + "\nSELECT * FROM tagged"

LOAD_QUOTES_SQL = _with(CURRENT_QUOTES_CTE) + "\nSELECT * FROM cur"

DAILY_RETURNS_SQL = _with(QUOTE_RETURNS_CTE) + "\nSELECT symbol, date, close, pct_change FROM qret"

PREPARE_RETURNS_SQL = _with(QUOTE_RETURNS_CTE) + """
SELECT date, high, low, open, close, volume, adj_close, symbol, pct_change FROM qret"""

SELECT_QUOTES_SQL = _with(TAGGED_QUOTES_CTE, HOLDINGS_CTE) + """
SELECT source_file, symbol, date, open, high, low, close, volume, adj_close, loaded_at
FROM tagged
WHERE date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
  AND symbol IN (SELECT symbol FROM hold)"""

# -- returns files -----------------------------------------------------------

READ_RETURNS_CSV_SQL = _with(RETURN_ROWS_CTE) + "\nSELECT * FROM ret"

WRITE_RETURNS_CSV_SQL = _with(RETURN_ROWS_CTE) + """
SELECT date, high, low, open, close, volume, adj_close, symbol, pct_change FROM ret"""

TO_BASIS_POINTS_SQL = _with(RETURN_ROWS_CTE) + f"""
SELECT path, line_no, symbol, date, pct_change, {_bps("pct_change")} AS bps FROM ret"""

# -- allocation --------------------------------------------------------------

HOLDINGS_TABLE_SQL = _with(HOLDINGS_CTE) + "\nSELECT portfolio_id, symbol, total, n FROM w"

EQUAL_ALLOCATION_SQL = _with(HOLDINGS_CTE) + """
SELECT portfolio_id, symbol, total, total / n AS amount, (total / n) / total AS weight FROM w"""

AMOUNTS_TO_WEIGHTS_CTE = """
lots AS (SELECT DISTINCT position_id, portfolio_id, symbol, amount FROM positions WHERE amount IS NOT NULL),
held AS (SELECT portfolio_id, symbol, sum(amount) AS amount FROM lots GROUP BY ALL),
aw AS (
  SELECT h.portfolio_id, h.symbol, p.total, h.amount, h.amount / p.total AS weight
  FROM held h JOIN portfolios p USING (portfolio_id)),
pw AS (SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS n FROM aw)"""

AMOUNTS_TO_WEIGHTS_SQL = _with(AMOUNTS_TO_WEIGHTS_CTE) + "\nSELECT portfolio_id, symbol, total, amount, weight FROM aw"

# -- scenarios ---------------------------------------------------------------

ATTACH_WEIGHTS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE) + """
SELECT x.portfolio_id, r.date, r.symbol, r.pct_change, x.weight FROM ret r JOIN w x USING (symbol)"""

SYMBOL_CONTRIBUTIONS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE) + f"""
SELECT portfolio_id, symbol, date, contribution, {_bps("contribution")} AS bps
FROM (SELECT x.portfolio_id, r.symbol, r.date, sum(r.pct_change * x.weight) AS contribution
      FROM ret r JOIN w x USING (symbol) GROUP BY ALL)"""

COMPLETE_DATES_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _portfolio_days("w", "pdays")) + """
SELECT portfolio_id, date FROM pdays"""

PORTFOLIO_RETURNS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _portfolio_days("w", "pdays")) + """
SELECT portfolio_id, date, pct, bps FROM pdays"""

SCENARIO_COUNTS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _portfolio_days("w", "pdays")) + f"""
SELECT h.portfolio_id,
  CAST(coalesce(s.cnt, 0) AS BIGINT) AS symbol_scenarios,
  CAST(coalesce(d.cnt, 0) AS BIGINT) AS day_scenarios,
  {TRIALS}::DOUBLE / NULLIF(coalesce(s.cnt, 0), 0) AS symbol_rate,
  {TRIALS}::DOUBLE / NULLIF(coalesce(d.cnt, 0), 0) AS day_rate
FROM (SELECT DISTINCT portfolio_id FROM w) h
LEFT JOIN (SELECT x.portfolio_id, count(DISTINCT (r.symbol, r.date)) AS cnt
           FROM w x JOIN ret r USING (symbol) GROUP BY ALL) s USING (portfolio_id)
LEFT JOIN (SELECT portfolio_id, count(*) AS cnt FROM pdays GROUP BY ALL) d USING (portfolio_id)"""

BOOTSTRAP_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _portfolio_days("w", "pdays")) + """,
num AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY date) - 1 AS idx,
            count(*) OVER (PARTITION BY portfolio_id) AS m
  FROM pdays),""" + _draws("num", 2, "draws2") + """
SELECT n.portfolio_id, n.date, d.draws FROM num n JOIN draws2 d USING (m, idx)"""

# -- resampling passes -------------------------------------------------------

SYMBOL_RISK_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _pass_one("bands1")) + """
SELECT portfolio_id, symbol, p05, p50, p95 FROM bands1"""

LOSS_SYMBOLS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _pass_one("bands1")) + """
SELECT portfolio_id, symbol, p50 FROM bands1 WHERE p50 <= 0"""

GAIN_SYMBOLS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _pass_one("bands1")) + """
SELECT portfolio_id, symbol, p50 FROM bands1 WHERE p50 > 0"""

REBALANCE_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, REBALANCED_WEIGHTS_CTE) + """
SELECT portfolio_id, symbol, is_loss, weight, weight * total AS amount FROM nw"""

COMBINE_ALLOCATIONS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, REBALANCED_WEIGHTS_CTE) + """,
alloc AS (
  SELECT portfolio_id, symbol, total / (2 * n) AS amount, total FROM nw WHERE is_loss
  UNION ALL
  SELECT x.portfolio_id, x.symbol,
         x.total * (1.0::DOUBLE - l.big_l / (2 * x.n)) / (x.n - l.big_l) AS amount, x.total
  FROM nw x JOIN losers l USING (portfolio_id) WHERE NOT x.is_loss)
SELECT portfolio_id, symbol, amount, amount / total AS weight FROM alloc"""

PORTFOLIO_RISK_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _pass_two("w", "bands2")) + """
SELECT portfolio_id, p05, p50, p95 FROM bands2"""

SCENARIO_VALUES_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _pass_two("w", "bands2")) + _values("bands2")

REBALANCED_RISK_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, REBALANCED_WEIGHTS_CTE,
                            _pass_two("nw", "bands2")) + _values("bands2")

REBALANCED_RISK_REPORT_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, REBALANCED_WEIGHTS_CTE,
                                   _pass_two("nw", "bands2"), "vals AS (" + _values("bands2") + ")") + """
SELECT portfolio_id, 1 AS line_no, 'Your initial investment is $' || total AS line FROM vals
UNION ALL SELECT portfolio_id, 2, 'In the Worst Case your stock holding could be $' || worst FROM vals
UNION ALL SELECT portfolio_id, 3, 'In the Most Likely Case your stock holding could be $' || likely FROM vals
UNION ALL SELECT portfolio_id, 4, 'In the Best Case your stock holding could be $' || best FROM vals"""

PORTFOLIO_RISK_POSITIONS_SQL = _with(RETURN_ROWS_CTE, AMOUNTS_TO_WEIGHTS_CTE, _pass_two("pw", "bands2")) + """
SELECT portfolio_id, p05, p50, p95 FROM bands2"""

POSITIONS_SYMBOL_RISK_SQL = _with(RETURN_ROWS_CTE, AMOUNTS_TO_WEIGHTS_CTE, _pass_one("bands1", "pw")) + """
SELECT portfolio_id, symbol, p05, p50, p95 FROM bands1"""

REBALANCED_POSITIONS_RISK_SQL = _with(RETURN_ROWS_CTE, AMOUNTS_TO_WEIGHTS_CTE, _pass_one("bands1", "pw")) + """,
freed AS (
  SELECT portfolio_id, coalesce(sum(weight / 2) FILTER (WHERE p50 <= 0), 0) AS freed, count(*) FILTER (WHERE p50 > 0) AS gainers
  FROM pw JOIN bands1 USING (portfolio_id, symbol) GROUP BY ALL),
nw AS (
  SELECT x.portfolio_id, x.symbol, x.n, CASE WHEN b.p50 <= 0 THEN x.weight / 2 ELSE x.weight + f.freed / f.gainers END AS weight
  FROM pw x JOIN bands1 b USING (portfolio_id, symbol) JOIN freed f USING (portfolio_id)),""" + _pass_two("nw", "bands2") + """
SELECT b.portfolio_id, p.total,
  CAST(p.total + floor(round(p.total * b.p05 / 100, 6) + 0.5) AS BIGINT) AS worst,
  CAST(p.total + floor(round(p.total * b.p50 / 100, 6) + 0.5) AS BIGINT) AS likely,
  CAST(p.total + floor(round(p.total * b.p95 / 100, 6) + 0.5) AS BIGINT) AS best
FROM bands2 b JOIN portfolios p USING (portfolio_id)"""

LOSS_DRIVERS_SQL = _with(RETURN_ROWS_CTE, AMOUNTS_TO_WEIGHTS_CTE, _portfolio_days("pw", "pdays")) + """,
tail AS (
  SELECT portfolio_id, date, count(*) OVER (PARTITION BY portfolio_id) AS tail_days
  FROM pdays JOIN (SELECT portfolio_id, round(quantile_cont(bps::DOUBLE, 0.05), 6) AS p05 FROM pdays GROUP BY ALL) USING (portfolio_id)
  WHERE bps <= p05)
SELECT x.portfolio_id, x.symbol, t.tail_days, sum(r.pct_change * x.weight) / t.tail_days AS contribution,
  max(p.total) * sum(r.pct_change * x.weight) / t.tail_days / 100 AS dollars
FROM pw x JOIN ret r USING (symbol) JOIN tail t ON t.portfolio_id = x.portfolio_id AND t.date = r.date
JOIN portfolios p ON p.portfolio_id = x.portfolio_id GROUP BY x.portfolio_id, x.symbol, t.tail_days"""

POSITIONS_VALUE_AT_RISK_SQL = _with(RETURN_ROWS_CTE, AMOUNTS_TO_WEIGHTS_CTE, _pass_two("pw", "bands2")) + """
SELECT b.portfolio_id, p.total,
  CAST(p.total + floor(round(p.total * b.p05 / 100, 6) + 0.5) AS BIGINT) AS worst,
  CAST(p.total + floor(round(p.total * b.p50 / 100, 6) + 0.5) AS BIGINT) AS likely,
  CAST(p.total + floor(round(p.total * b.p95 / 100, 6) + 0.5) AS BIGINT) AS best
FROM bands2 b JOIN portfolios p USING (portfolio_id)"""

HISTORICAL_BANDS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _portfolio_days("w", "pdays"),
                             _weighted_bands("pdays", ["portfolio_id"], "bps", None, "hb")) + """
SELECT h.portfolio_id, d.days, h.p05, h.p50, h.p95
FROM hb h JOIN (SELECT portfolio_id, count(*) AS days FROM pdays GROUP BY ALL) d USING (portfolio_id)"""

HISTORICAL_SYMBOL_BANDS_SQL = _with(RETURN_ROWS_CTE) + f""",
sdays AS (SELECT symbol, date, {_bps("sum(pct_change)")} AS bps FROM ret GROUP BY ALL),""" + \
    _weighted_bands("sdays", ["symbol"], "bps", None, "hsb") + """
SELECT h.symbol, d.days, h.p05, h.p50, h.p95
FROM hsb h JOIN (SELECT symbol, count(*) AS days FROM sdays GROUP BY ALL) d USING (symbol)"""

# -- from landed quotes ------------------------------------------------------

_QRET_AS_RET = """
ret AS (SELECT symbol, date, pct_change FROM qret)"""

PORTFOLIO_RISK_FROM_QUOTES_SQL = _with(QUOTE_RETURNS_CTE, _QRET_AS_RET, HOLDINGS_CTE,
                                       _pass_two("w", "bands2")) + """
SELECT portfolio_id, p05, p50, p95 FROM bands2"""

REBALANCED_RISK_FROM_QUOTES_SQL = _with(QUOTE_RETURNS_CTE, _QRET_AS_RET, HOLDINGS_CTE,
                                        REBALANCED_WEIGHTS_CTE, _pass_two("nw", "bands2")) + _values("bands2")

SYMBOL_RISK_UNIVERSE_SQL = _with(QUOTE_RETURNS_CTE) + f""",
snum AS (
  SELECT symbol, date, {_bps("pct_change")} AS bps,
    row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS idx,
    count(*) OVER (PARTITION BY symbol) AS m
  FROM qret),""" + _draws("snum", 1, "sdraws") + """,
sdrawn AS (SELECT n.symbol, n.bps, d.draws FROM snum n JOIN sdraws d USING (m, idx)),""" + \
    _weighted_bands("sdrawn", ["symbol"], "bps", "draws", "sb") + """
SELECT sb.symbol, c.days, sb.p05, sb.p50, sb.p95
FROM sb JOIN (SELECT symbol, count(*) AS days FROM qret GROUP BY ALL) c USING (symbol)"""

# -- backtests and gaps --------------------------------------------------------

RETURNS_ONCE_CTE = RETURN_ROWS_CTE.replace("\nret AS", "\nret_lines AS") + """,
ret_once AS (SELECT DISTINCT date, symbol, pct_change FROM ret_lines)"""

BACKTEST_BANDS_SQL = _with(RETURNS_ONCE_CTE, "ret AS (FROM ret_once)", HOLDINGS_CTE, _portfolio_days("w", "pdays")) + """,
forecast AS (
  SELECT portfolio_id, bps, count(*) OVER earlier AS k,
    round(quantile_cont(bps::DOUBLE, 0.05) OVER earlier, 6) AS p05, round(quantile_cont(bps::DOUBLE, 0.95) OVER earlier, 6) AS p95
  FROM pdays WINDOW earlier AS (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT portfolio_id, count(*) AS days, count(*) FILTER (WHERE bps < p05) AS below, count(*) FILTER (WHERE bps > p95) AS above,
  count(*) FILTER (WHERE bps < p05) / count(*) AS below_rate
FROM forecast WHERE k >= 10 GROUP BY portfolio_id"""

ROLLING_BANDS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE, _portfolio_days("w", "pdays")) + """,
bands AS (
  SELECT portfolio_id, date, count(*) OVER latest AS k, quantile_cont(bps::DOUBLE, 0.05) OVER latest / 100 AS p05,
    quantile_cont(bps::DOUBLE, 0.5) OVER latest / 100 AS p50, quantile_cont(bps::DOUBLE, 0.95) OVER latest / 100 AS p95
  FROM pdays WINDOW latest AS (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT portfolio_id, date, p05, p50, p95 FROM bands WHERE k = 60"""

BACKTEST_REBALANCING_SQL = _with(
    RETURNS_ONCE_CTE, "ret AS (FROM ret_once WHERE date < DATE '2024-07-01')",
    HOLDINGS_CTE.replace("<> ''),", "<> '' AND " + _t("e") + " IN (SELECT symbol FROM ret)),"), REBALANCED_WEIGHTS_CTE) + """,
growth AS (SELECT symbol, product(1 + pct_change / 100) AS g FROM ret_once WHERE date >= DATE '2024-07-01' GROUP BY symbol)
SELECT portfolio_id, count(*) FILTER (WHERE is_loss) AS losers, sum(total / n * coalesce(g, 1)) AS equal_value,
  sum(weight * total * coalesce(g, 1)) + max(total) - sum(weight * total) AS rebalanced_value
FROM nw LEFT JOIN growth USING (symbol) GROUP BY portfolio_id"""

HISTORY_GAPS_SQL = _with(RETURN_ROWS_CTE, HOLDINGS_CTE) + """,
has AS (SELECT DISTINCT symbol, date FROM ret),
held AS (SELECT w.portfolio_id, w.n, has.date, count(*) AS c FROM w JOIN has USING (symbol) GROUP BY ALL),
gaps AS (
  SELECT w.portfolio_id, w.symbol, held.c, w.n, has.symbol IS NULL AS missing
  FROM w JOIN held USING (portfolio_id) LEFT JOIN has ON has.symbol = w.symbol AND has.date = held.date)
SELECT w.portfolio_id, w.symbol, count(*) FILTER (WHERE g.c = g.n) AS complete_days, count(*) FILTER (WHERE g.missing) AS missing_days,
  count(*) FILTER (WHERE g.missing AND g.c = g.n - 1) AS blocked_days
FROM w LEFT JOIN gaps g USING (portfolio_id, symbol) GROUP BY ALL"""

REBALANCE_ORDERS_SQL = _with(RETURN_ROWS_CTE, AMOUNTS_TO_WEIGHTS_CTE, _pass_one("bands1", "pw"), CURRENT_QUOTES_CTE) + """,
traded AS (SELECT symbol, max(date) AS price_date, arg_max(close, date) AS price FROM cur WHERE close > 0 AND isfinite(close) GROUP BY symbol),
freed AS (
  SELECT portfolio_id, coalesce(sum(amount / 2) FILTER (WHERE p50 <= 0), 0) AS freed, count(*) FILTER (WHERE p50 > 0) AS gainers
  FROM pw JOIN bands1 USING (portfolio_id, symbol) GROUP BY ALL),
orders AS (
  SELECT portfolio_id, symbol, amount, CASE WHEN p50 <= 0 THEN -amount / 2 ELSE freed / gainers END AS trade
  FROM pw JOIN bands1 USING (portfolio_id, symbol) JOIN freed USING (portfolio_id))
SELECT portfolio_id, symbol, amount, trade, price_date, price, trade / price AS shares FROM orders LEFT JOIN traded USING (symbol)"""

# -- fund returns from quotes ---------------------------------------------------

FUND_RETURNS_FROM_QUOTES_SQL = _with(QUOTE_RETURNS_CTE, _QRET_AS_RET, HOLDINGS_CTE, _portfolio_days("w", "pdays")) + """
SELECT portfolio_id, date, pct, bps FROM pdays"""
