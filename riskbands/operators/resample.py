"""Reproducible resampling with replacement, and weighted percentiles.

A resampling pass draws ``trials`` scenarios with replacement from the
``m`` scenarios of each portfolio, numbered 0 to m-1.  Trial ``t`` picks
number ``h mod m``, where ``h`` is the first 15 hexadecimal digits of the
MD5 of the text ``"<seed>:<pass>:<t>"`` read as an integer.  The draw
counts therefore depend only on (seed, pass, trials, m): they are computed
once per distinct ``m``, as one array of ``m`` counts, and shared by every
portfolio with that many scenarios, instead of drawing a million trials per
portfolio.  A holding takes its slice of the array, a portfolio's days join
on ``(m, idx)``, and percentiles use the draw count as a frequency, so no
table ever holds one row per trial.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.operators.day_matrix import SLICE_VALUES, DayMatrix
from riskbands.operators.materialize import lookup_join, materialize
from riskbands.operators.scenarios import spread_by_fund
from riskbands.session import reader_path, shared_dir

# Percentile levels of the one-day band: downside, median, upside.
BAND_LEVELS = (0.05, 0.5, 0.95)
BAND_NAMES = ("p05", "p50", "p95")

DEFAULT_TRIALS = 1_000_000
DEFAULT_SEED = 42
SYMBOL_PASS = 1
PORTFOLIO_PASS = 2

DRAWS_SCHEMA = "m bigint, counts array<bigint>"
# Trial hashes counted at once in a task, 8 bytes each; so many stay in a processor's cache.
HASH_BLOCK = 1 << 16
# Tables of draw counts that are sent to all tasks, in rows of at most a few thousand days.
SMALL_DRAWS = 2_000
FEW_DATES = 500  # up to which draws are made for series of every length
BAND_VALUES = 200_000  # returns of holdings looked at together


def trial_hash_column(seed: int, pass_no: int, trial: Column | str) -> Column:
    """``h`` of a trial number: the first 15 hex digits of MD5("<seed>:<pass>:<t>")."""
    trial = F.col(trial) if isinstance(trial, str) else trial
    text = F.concat(F.lit(f"{seed}:{pass_no}:"), trial.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def trial_hashes_python(seed: int, pass_no: int, trials: int) -> np.ndarray:
    """The same hashes computed with hashlib, for checking the Spark table."""
    prefix = f"{seed}:{pass_no}:".encode()
    return np.fromiter(
        (int.from_bytes(hashlib.md5(prefix + str(t).encode()).digest()[:8], "big") >> 4
         for t in range(trials)),
        dtype=np.int64, count=trials)


def _committed_table(spark: SparkSession, base: str) -> str | None:
    """A folder in ``base`` whose table was written to the end, if there is one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f.getPath().toString() for f in fs.listStatus(path(base))] if fs.exists(path(base)) else []
    return next((f for f in sorted(folders) if fs.exists(path(f"{f}/_SUCCESS"))), None)


def trial_table(spark: SparkSession, seed: int, pass_no: int, trials: int) -> str:
    """Folder of the trial-hash table for (seed, pass, trials).

    The hashes are computed by Spark (``md5`` over ``spark.range``) and
    committed under the shared checkpoint folder, where every task can load
    them.  A committed table is reused.  Every writer has a folder of its own,
    so jobs that start at the same time don't meet, and what a lost job left
    behind is neither read nor touched.
    """
    base = f"{shared_dir(spark)}/riskbands-trials/seed={seed}/pass={pass_no}/trials={trials}"
    ready = _committed_table(spark, base)
    if ready:
        return ready
    path = f"{base}/{uuid.uuid4().hex[:12]}"
    (spark.range(0, trials, numPartitions=max(1, min(16, trials // 65536 + 1)))
     .select(trial_hash_column(seed, pass_no, "id").alias("h"))
     .write.parquet(path))
    return path


def _bincount_batches(path: str):
    """Task function of ``draw_counts``: counts the trial hashes block by block for all its ``m``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.dataset as ds

        for batch in batches:
            counts = {int(m): np.zeros(int(m), dtype=np.int64) for m in batch["m"]}
            if counts:
                for block in ds.dataset(path, format="parquet").to_batches(columns=["h"], batch_size=HASH_BLOCK):
                    hashes = block.column("h").to_numpy()
                    for m, found in counts.items():
                        picked = hashes // m  # the remainder by way of the quotient, which numpy finds faster
                        picked *= -m
                        picked += hashes
                        found += np.bincount(picked, minlength=m)
            for m, found in counts.items():
                yield pd.DataFrame({"m": [m], "counts": [found]})
    return count


def _poisson_batches(seed: int, pass_no: int, trials: int):
    """Task function of ``poisson_counts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in map(int, batch["m"]):
                counts = np.random.default_rng([seed, pass_no, m]).poisson(trials / m, size=m)
                yield pd.DataFrame({"m": [m], "counts": [counts]})
    return count


def _partitions_for(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism * 2,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def draw_counts(m_values: DataFrame, seed: int = DEFAULT_SEED, pass_no: int = PORTFOLIO_PASS,
                trials: int = DEFAULT_TRIALS) -> DataFrame:
    """``m, counts``: how many of the trials pick each of the ``m`` scenarios, in order.

    ``m_values`` has a column ``m``; duplicates are removed.  Each distinct
    ``m`` is one vectorised ``bincount`` over the trial hashes (see
    ``trial_table``).  Every ``m`` costs the same, so the distinct values
    are dealt round-robin over a fixed number of tasks: adaptive execution
    keeps that count instead of coalescing the tiny input into one task.
    Counts sum to ``trials`` for every ``m``.
    """
    table = reader_path(trial_table(m_values.sparkSession, seed, pass_no, trials))
    distinct = m_values.select(F.col("m").cast("bigint")).where(F.col("m") > 0).distinct()
    return (distinct.repartition(_partitions_for(m_values))
            .mapInPandas(_bincount_batches(table), DRAWS_SCHEMA))


def poisson_counts(m_values: DataFrame, seed: int = DEFAULT_SEED, pass_no: int = PORTFOLIO_PASS,
                   trials: int = DEFAULT_TRIALS) -> DataFrame:
    """``m, counts`` with each scenario drawn an independent Poisson number of times.

    The mean is ``trials / m``, so the total is only near ``trials``, as in
    sampling rows with replacement at rate ``trials / m``.  The counts of
    each ``m`` come from a generator seeded by (seed, pass, m), so a
    recomputed task yields the same draws.
    """
    distinct = m_values.select(F.col("m").cast("bigint")).where(F.col("m") > 0).distinct()
    return (distinct.repartition(_partitions_for(m_values))
            .mapInPandas(_poisson_batches(seed, pass_no, trials), DRAWS_SCHEMA))


def alias_table(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For draws with unequal chances: per cell, how much of it is its own, and which number has the rest.

    Cells are equally likely.  Each number with less than an even share keeps
    its cell in part, and one with more than that fills it up (Vose, 1991).
    """
    share = chances * (len(chances) / chances.sum())
    other = np.arange(len(share))
    poor, rich = [list(np.flatnonzero(x)) for x in (share < 1, share >= 1)]
    while poor and rich:
        cell = poor.pop()
        other[cell] = rich[-1]
        share[rich[-1]] -= 1 - share[cell]
        if share[rich[-1]] < 1:
            poor.append(rich.pop())
    share[poor + rich] = 1
    return share, other


def recent_counts(decay: float) -> Callable[[DataFrame, int, int, int], DataFrame]:
    """A way to draw like ``draw_counts`` that prefers late scenarios.

    The last of ``m`` scenarios is the likeliest; each one before it has
    ``decay`` times the chance of the next.  A draw takes constant time,
    whatever ``m`` is, and depends only on (seed, pass, m).
    """
    def draw(m_values: DataFrame, seed: int, pass_no: int, trials: int) -> DataFrame:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for m in map(int, batch["m"]):
                    share, other = alias_table(decay ** np.arange(m - 1, -1, -1, dtype=float))
                    counts = np.zeros(m, dtype=np.int64)
                    random = np.random.default_rng([seed, pass_no, m])
                    for start in range(0, trials, HASH_BLOCK):
                        point = random.random(min(HASH_BLOCK, trials - start)) * m
                        cell = point.astype(np.int64)
                        counts += np.bincount(np.where(point - cell < share[cell], cell, other[cell]), minlength=m)
                    yield pd.DataFrame({"m": [m], "counts": [counts]})

        distinct = m_values.select(F.col("m").cast("bigint")).where(F.col("m") > 0).distinct()
        return distinct.repartition(_partitions_for(m_values)).mapInPandas(count, DRAWS_SCHEMA)
    return draw


def possible_lengths(days: DataFrame, series: DataFrame) -> DataFrame:
    """``m``: the lengths of ``series``, or all that any series of these ``days`` can have if these are few.

    Computing every series only to learn its length takes far longer than some spare draws.
    """
    dates = days.select("date").distinct().count()
    if dates > FEW_DATES:
        return series.select(F.size("days").alias("m"))
    return days.sparkSession.range(1, dates + 1).select(F.col("id").alias("m"))


def number_by_date(days: DataFrame, key: str | Sequence[str] = "portfolio_id") -> DataFrame:
    """Add ``idx`` (0 to m-1 in date order) and ``m`` to per-(key, date) rows.

    The window is partitioned by the key, so each group is one key's
    history of dates.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordered = Window.partitionBy(*keys).orderBy("date")
    return (days.withColumn("idx", (F.row_number().over(ordered) - 1).cast("bigint"))
            .withColumn("m", F.count("*").over(Window.partitionBy(*keys))))


def symbol_offsets(days: DataFrame, weights: DataFrame) -> DataFrame:
    """Per holding, where its scenarios start in the fund's numbering.

    ``days`` has ``symbol, date, pct_sum`` once per (symbol, date) and
    ``weights`` has ``portfolio_id, symbol, weight``.  Scenarios are
    numbered by symbol (byte order), then date, so a holding's first
    number (``offset``) is the total date count of the fund's smaller
    symbols, and ``m`` is the fund's total.  The window runs over a fund's
    holdings only.  A held symbol without any return row fails the job,
    naming it.

    Columns: portfolio_id, symbol, weight, cnt, offset, m.
    """
    counts = days.groupBy("symbol").agg(F.count("*").alias("cnt"))
    held = lookup_join(spread_by_fund(weights.select("portfolio_id", "symbol", "weight")),
                       materialize(counts), ["symbol"], "left", salts=16)
    checked = F.when(F.col("cnt").isNull(), F.raise_error(F.concat(
        F.lit("held symbol "), F.col("symbol"), F.lit(" of portfolio "),
        F.col("portfolio_id").cast("string"), F.lit(" has no return rows")))
    ).otherwise(F.col("cnt")).cast("bigint")
    fund = Window.partitionBy("portfolio_id")
    before = fund.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    return (held.withColumn("cnt", checked)
            .withColumn("offset", F.coalesce(F.sum("cnt").over(before), F.lit(0)))
            .withColumn("m", F.sum("cnt").over(fund))
            .select("portfolio_id", "symbol", "weight", "cnt", "offset", "m"))


def attach_draws(scenarios: DataFrame, draws: DataFrame) -> DataFrame:
    """Join each numbered scenario to its draw count; undrawn scenarios drop out.

    ``draws`` should be materialised: as one row per scenario it is broadcast when its checked size
    allows, which keeps the scenarios in their funds' partitions for the
    percentiles; otherwise both sides shuffle on ``(m, idx)``.
    """
    rows = materialize(draws.select("m", F.posexplode("counts").alias("idx", "draws")).where("draws > 0")
                       .withColumn("idx", F.col("idx").cast("bigint")))
    return lookup_join(scenarios, rows, ["m", "idx"], salts=8)


def holding_bands(days: DataFrame, offsets: DataFrame, draws: DataFrame) -> DataFrame:
    """``portfolio_id, symbol, p05, p50, p95`` of each holding's drawn scenarios.

    A holding's scenarios are its symbol's dates in order, so they are a
    slice of the draw counts of its ``m``.  Holdings meet these counts in
    slices, with a copy of an ``m`` that many share in several of them, and read
    their symbols' returns from the shared matrix: nothing as long as a
    history is shuffled per holding.  A symbol's returns are sorted once for
    all its holdings, as a weight doesn't change their order.
    A holding of which no scenario was drawn fails the job, naming it.
    """
    matrix = DayMatrix(days)
    slices = matrix.slices(offsets)
    share = max(1, SLICE_VALUES // (4 * max(1, len(matrix.dates))))
    places = materialize(offsets.groupBy("m").agg(F.ceil(F.count("*") / share).alias("places")))
    piece = F.pmod(F.xxhash64("m", "place"), F.lit(slices)).alias("slice")
    held = (lookup_join(offsets, places, ["m"]).withColumn("place", F.pmod(F.xxhash64("portfolio_id", "symbol"), "places"))
            .select(piece, "portfolio_id", "symbol", "weight", "cnt", "offset", "m"))
    counts = (lookup_join(draws, places, ["m"], salts=1).withColumn("place", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("places") - 1)))
              .select(piece, "m", "counts"))

    def judge(held: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.drop_duplicates("m")  # several copies may come to one slice
        bands = [holding_band_block(held, counts, vectors) for vectors in matrix.blocks()] if len(held) else []
        return pd.concat(bands or [pd.DataFrame(columns=["portfolio_id", "symbol", *BAND_NAMES])])

    # An explicit number of partitions, as adaptive execution would put many small but slow slices into one task.
    dealt = [rows.repartition(2 * slices, "slice").groupBy("slice") for rows in (held, counts)]
    return dealt[0].cogroup(dealt[1]).applyInPandas(
        judge, "portfolio_id bigint, symbol string, p05 double, p50 double, p95 double")


def holding_band_block(held: pd.DataFrame, counts: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """Bands of those of the holdings whose symbols are in a block of the matrix."""
    size = vectors["pct"].map(len).to_numpy(dtype=int)
    start, pct, order = np.cumsum(size) - size, np.concatenate(vectors["pct"].to_list()), ascending(vectors["pct"])
    pct, day = pct[order], order - np.repeat(start, size)

    at = pd.Index(vectors["symbol"]).get_indexer(held["symbol"])
    held, at = held[at >= 0], at[at >= 0]
    drawn = pd.Index(counts["m"]).get_indexer(held["m"])
    held, at, drawn = held[drawn >= 0], at[drawn >= 0], drawn[drawn >= 0]
    lengths = counts["counts"].map(len).to_numpy(dtype=int)
    draws = np.concatenate([np.empty(0, np.int64), *counts["counts"]])
    first = (np.cumsum(lengths) - lengths)[drawn] + held["offset"].to_numpy(dtype=int)

    out, step = [], max(1, BAND_VALUES // max(1, size.max(initial=1)))
    for begin in range(0, len(held), step):
        part = slice(begin, begin + step)
        own = size[at[part]]
        before = np.cumsum(own) - own
        value = np.arange(own.sum()) + np.repeat(start[at[part]] - before, own)
        times = draws[day[value] + np.repeat(first[part], own)]
        out.append(_bands(held.iloc[part], pct[value], times, np.add.reduceat(times, before)))
    return pd.concat(out) if out else pd.DataFrame(columns=["portfolio_id", "symbol", *BAND_NAMES])


def series_bands(series: DataFrame, draws: DataFrame | None = None) -> DataFrame:
    """``portfolio_id, days, p05, p50, p95`` of each fund's days as often as they were drawn, or once each.

    ``series`` has ``portfolio_id, pct``, the returns of a fund's days in
    order, and ``draws`` (``m, counts``) how often each of ``m`` days was drawn.
    """
    rows = series.select("portfolio_id", F.lit("").alias("symbol"), F.lit(1.0).alias("weight"), "pct", F.size("pct").cast("bigint").alias("m"))
    if draws is None:
        rows = rows.withColumn("draws", F.array_repeat(F.lit(1).cast("bigint"), F.col("m").cast("int")))
    else:
        rows = lookup_join(rows, draws.select("m", F.col("counts").alias("draws")), ["m"], row_limit=SMALL_DRAWS, salts=16)
    return rows.mapInPandas(_series_batches, "portfolio_id bigint, days bigint, p05 double, p50 double, p95 double")


def worst_days(series: DataFrame) -> DataFrame:
    """``portfolio_id, days``: each fund's days at or below its 5th percentile, each day of ``series`` counted once."""
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.assign(symbol="", weight=1.0, draws=batch["pct"].map(lambda pct: np.ones(len(pct), dtype=np.int64)))
            for bands in _band_batches(iter([rows])):
                limits = np.round(bands["p05"].to_numpy() * 100, 6)
                yield batch[["portfolio_id"]].assign(days=[
                    days[whole_basis_points(pct) <= limit] for days, pct, limit in zip(batch["days"], batch["pct"], limits)])

    return series.select("portfolio_id", "days", "pct").mapInPandas(choose, "portfolio_id bigint, days array<int>")


def _series_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for bands in _band_batches(iter([batch])):
            yield bands.drop(columns="symbol").assign(days=batch["m"])


def _band_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        size = batch["draws"].map(len).to_numpy()
        owner = np.repeat(np.arange(len(batch)), size)
        draws = np.concatenate(batch["draws"].to_list()).astype(np.int64)
        pct = np.concatenate(batch["pct"].to_list())
        order = ascending(batch["pct"])
        yield _bands(batch, pct[order], draws[order], np.bincount(owner, draws, minlength=len(batch)).astype(np.int64))


def ascending(rows: Iterable[np.ndarray]) -> np.ndarray:
    """Positions in the concatenated rows that put each row in ascending order; short sorts are far faster than one of all."""
    orders, start = [np.empty(0, np.int64)], 0
    for row in rows:
        orders.append(np.argsort(row) + start)
        start += len(row)
    return np.concatenate(orders)


def _bands(held: pd.DataFrame, pct: np.ndarray, draws: np.ndarray, total: np.ndarray) -> pd.DataFrame:
    """Bands of holdings, given the returns of each in ascending order, how often each was drawn, and their sums."""
    for i in np.flatnonzero(total == 0):
        row = held.iloc[i]
        raise ValueError(f"no trial drew a scenario of holding {row['symbol']} of portfolio {row['portfolio_id']}; use more trials")
    reached, before, weight = np.cumsum(draws), np.cumsum(total) - total, held["weight"].to_numpy()
    out = {"portfolio_id": held["portfolio_id"], "symbol": held["symbol"]}
    for level, name in zip(BAND_LEVELS, BAND_NAMES):
        pos = (total - 1) * level
        low, high = (whole_basis_points(weight * pct[np.searchsorted(
            reached, before + np.where(weight < 0, total - 1 - rank, rank).astype(np.int64), side="right")]).astype(float)
            for rank in (np.floor(pos), np.ceil(pos)))
        mixed = (np.ceil(pos) - pos) * low + (pos - np.floor(pos)) * high
        out[name] = np.where((np.ceil(pos) == np.floor(pos)) | (low == high), low, mixed) / 100
    return pd.DataFrame(out)


def whole_basis_points(pct: np.ndarray) -> np.ndarray:
    """``to_basis_points`` for an array: ``ceil(round(pct * 100, 6))``, halves rounded away from zero."""
    x = pct * 100.0
    below = np.floor(x)
    rest = x - below
    out = np.where((rest > 0) & (rest < 5e-7), below, np.ceil(x))
    for i in np.flatnonzero(np.abs(rest - 5e-7) < 1e-12 + np.abs(x) * 1e-15):
        out[i] = np.ceil(float(Decimal(repr(float(x[i]))).quantize(Decimal("0.000001"), ROUND_HALF_UP)))
    return out.astype(np.int64)


def interpolate(n: Column, level: float, low: Column, high: Column) -> Column:
    """Percentile ``level`` of ``n`` values, in percent, from the values in basis points at the ranks around it."""
    pos, low, high = (n - 1) * F.lit(level), low.cast("double"), high.cast("double")
    mixed = (F.ceil(pos) - pos) * low + (pos - F.floor(pos)) * high
    return F.when((F.ceil(pos) == F.floor(pos)) | (low == high), low).otherwise(mixed) / F.lit(100.0)


def weighted_bands(df: DataFrame, keys: Sequence[str], value: str = "bps",
                   frequency: str | None = "draws", count: str | None = None) -> DataFrame:
    """Exact 5th, 50th and 95th percentiles of ``value`` per group, divided by 100.

    Each row counts ``frequency`` times (once when ``frequency`` is None);
    ``count`` names an output column for the number of values.
    With ``N`` values in a group, the level ``p`` sits at position
    ``pos = p * (N - 1)`` of the sorted values; with ``lo``/``hi`` the values
    at ranks ``floor(pos)`` and ``ceil(pos)``, the result is ``lo`` when the
    ranks or the values coincide and ``(ceil - pos) * lo + (pos - floor) * hi``
    otherwise -- the interpolation of Spark's ``percentile``.

    Counts are first summed per (group, value), so a group never holds more
    rows than it has distinct values (whole basis points keep that small);
    a running count over each group's values then locates the ranks.  All
    steps are hash aggregates and one sorted window, so nothing falls back
    to per-group object buffers however many groups there are.
    """
    keys = list(keys)
    weight = F.col(frequency) if frequency else F.lit(1)
    counted = df.groupBy(*keys, value).agg(F.sum(weight).alias("_d"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = (counted.withColumn("_c", F.sum("_d").over(running))
           .withColumn("_n", F.sum("_d").over(Window.partitionBy(*keys))))
    picks = []
    for i, level in enumerate(BAND_LEVELS):
        pos = (F.col("_n") - 1) * F.lit(level)
        picks.append(F.min(F.when(F.col("_c") > F.floor(pos), F.col(value))).alias(f"_lo{i}"))
        picks.append(F.min(F.when(F.col("_c") > F.ceil(pos), F.col(value))).alias(f"_hi{i}"))
    ranked = cum.groupBy(*keys).agg(F.first("_n").alias("_n"), *picks)
    bands = [interpolate(F.col("_n"), level, F.col(f"_lo{i}"), F.col(f"_hi{i}")).alias(name)
             for i, (level, name) in enumerate(zip(BAND_LEVELS, BAND_NAMES))]
    return ranked.select(*keys, *([F.col("_n").alias(count)] if count else []), *bands)
