"""Daily returns of funds as sparse weights times a matrix of returns.

The matrix has a row per symbol and a column per date, and next to it a
bitmap per symbol of the dates on which it has a return.  A fund's returns are
the weighted sum of its symbols' rows, and its complete dates the bitwise AND
of their bitmaps, so neither needs a row per holding and day.

The matrix is written once to the shared folder, and holdings are dealt out in
slices of whole funds.  A task reads the matrix block by block and adds each to
the sums of its funds, so only holdings are shuffled and memory is bounded by
the sizes of a slice and a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbands.session import new_work_dir, reader_path

BLOCK_BYTES = 16 << 20  # of the matrix
SLICE_VALUES = 50_000_000  # holdings of a slice times dates
PRODUCT_BYTES = 1 << 20  # of weighted rows at a time, which stay in a processor's cache
FUNDS_AT_ONCE = 2_000  # that a task hands on

SERIES = "portfolio_id bigint, n bigint, held bigint, days array<int>, pct array<double>"


class DayMatrix:
    """Returns of each symbol in date order, in the shared folder, where every task can read them in blocks.

    ``days`` has ``symbol, date, pct_sum``, once per symbol and date, and
    should be materialised.  ``dates`` are numbers of days since 1970.
    """

    def __init__(self, days: DataFrame):
        spark = days.sparkSession
        self.dates = np.sort(days.select(F.unix_date("date").alias("day")).distinct().toPandas()["day"].to_numpy(dtype=np.int32))
        rows = F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "pct_sum")))
        path = new_work_dir(spark, "day-matrix")
        (days.groupBy("symbol").agg(rows.alias("rows"))
         .select("symbol", F.col("rows.day").alias("days"), F.col("rows.pct_sum").alias("pct")).write.parquet(path))
        self.path = reader_path(path)

    def blocks(self) -> Iterator[pd.DataFrame]:
        """``symbol, days, pct`` of some symbols at a time."""
        import pyarrow.dataset as ds

        size = max(1, BLOCK_BYTES // (8 * max(1, len(self.dates))))
        for block in ds.dataset(self.path, format="parquet").to_batches(batch_size=size, batch_readahead=1, fragment_readahead=1):
            if len(block):
                yield block.to_pandas()

    def slices(self, held: DataFrame) -> int:
        """Into how many slices to deal these holdings: some for every core, all alike."""
        cores = held.sparkSession.sparkContext.defaultParallelism
        return cores * max(1, math.ceil(held.count() * len(self.dates) / SLICE_VALUES / cores))


def fund_series(days: DataFrame, weights: DataFrame) -> DataFrame:
    """``portfolio_id, days, pct``: each fund's complete dates in order, and its weighted return on each.

    ``days`` has ``symbol, date, pct_sum``, once per symbol and date, and
    should be materialised; ``weights`` has ``portfolio_id, symbol, weight, n``
    and is read twice, to count and to deal out its rows, so it should be
    materialised unless it is as cheap to derive as to store.  A date is complete if all ``n`` symbols of the fund have a return.  Dates
    are numbers of days since 1970.  Funds without a complete date have no row.

    The result takes far more room than the holdings.  Reading it twice
    multiplies twice, which costs less than to store it.  Every slice is a
    partition, and their number is explicit: holdings are few bytes but much
    work, so adaptive execution would put too many into one task.
    """
    matrix = DayMatrix(days)
    held = weights.select("portfolio_id", "symbol", "weight", F.col("n").cast("bigint").alias("n"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch.to_pandas() for batch in batches if len(batch)]
        if held:
            series = _multiply(pd.concat(held, ignore_index=True), matrix.blocks(), matrix.dates)
            for start in range(0, len(series), FUNDS_AT_ONCE):
                yield pa.RecordBatch.from_pandas(series.iloc[start:start + FUNDS_AT_ONCE], preserve_index=False)

    parts = held.repartition(matrix.slices(held), "portfolio_id").mapInArrow(multiply, SERIES)  # pandas would take arrays apart
    return parts.where((F.col("held") == F.col("n")) & (F.size("days") > 0)).select("portfolio_id", "days", "pct")


def _matrix(vectors: pd.DataFrame, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per symbol its returns, 0 where it has none, and the bitmap of its dates."""
    row = np.repeat(np.arange(len(vectors)), vectors["days"].map(len).to_numpy(dtype=int))
    column = np.searchsorted(dates, np.concatenate([np.empty(0, np.int32), *vectors["days"]]))
    values, has = np.zeros((len(vectors), len(dates))), np.zeros((len(vectors), len(dates)), dtype=bool)
    values[row, column] = np.concatenate([np.empty(0), *vectors["pct"]])
    has[row, column] = True
    return values, np.packbits(has, axis=1)


def _pieces(held: pd.DataFrame, blocks: Iterable[pd.DataFrame], dates: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some holdings at a time, in order, by their positions in ``held``, with the returns and bitmaps of their symbols."""
    code, symbols = pd.factorize(held["symbol"])
    step = max(1, PRODUCT_BYTES // (8 * max(1, len(dates))))
    for vectors in blocks:
        values, bitmaps = _matrix(vectors, dates)
        at = pd.Index(vectors["symbol"]).get_indexer(symbols)[code]
        own = np.flatnonzero(at >= 0)
        for start in range(0, len(own), step):
            part = own[start:start + step]
            yield part, values[at[part]], bitmaps[at[part]]


def _multiply(held: pd.DataFrame, vectors: pd.DataFrame | Iterable[pd.DataFrame], dates: np.ndarray | None = None) -> pd.DataFrame:
    """Dates on which all given holdings of a fund have a return, and their weighted sums.

    ``vectors`` is the whole matrix or its blocks one after the other, with their ``dates``.
    """
    if dates is None:
        vectors, dates = [vectors], np.unique(np.concatenate(vectors["days"].to_list()))
    held = held.sort_values("portfolio_id", kind="stable")
    fund, weight, n = (held[c].to_numpy() for c in ("portfolio_id", "weight", "n"))
    first = np.flatnonzero(np.diff(fund, prepend=fund[0] - 1))
    counts = np.diff(first, append=len(fund))
    owner = np.repeat(np.arange(len(first)), counts)
    sums, known = np.zeros((len(first), len(dates))), np.zeros(len(first), dtype=int)
    complete = np.full((len(first), (len(dates) + 7) // 8), 255, dtype=np.uint8)
    for part, values, bitmaps in _pieces(held, vectors, dates):
        start = np.flatnonzero(np.diff(owner[part], prepend=-1))
        funds = owner[part[start]]
        sums[funds] += np.add.reduceat(values * weight[part, None], start)
        complete[funds] &= np.bitwise_and.reduceat(bitmaps, start)
        known[funds] += np.diff(start, append=len(part))
    complete[known < counts] = 0  # a symbol without any return
    whole = [np.flatnonzero(np.unpackbits(bits, count=len(dates))) for bits in complete]
    return pd.DataFrame({
        "portfolio_id": fund[first], "n": n[first], "held": counts,
        "days": pd.Series([dates[w] for w in whole], dtype=object), "pct": pd.Series([s[w] for s, w in zip(sums, whole)], dtype=object)})


def mean_parts(days: DataFrame, weights: DataFrame, chosen: DataFrame) -> DataFrame:
    """``portfolio_id, symbol, tail_days, contribution``: each holding's mean weighted return on chosen days of its fund.

    ``days`` and ``weights`` are as in ``fund_series``, and ``chosen`` has
    ``portfolio_id, days``: complete dates, once per fund.
    """
    matrix = DayMatrix(days)
    held = weights.select("portfolio_id", "symbol", "weight")
    slices = matrix.slices(held)
    piece = F.pmod(F.xxhash64("portfolio_id"), F.lit(slices)).alias("slice")

    def average(held: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        at = pd.Index(chosen["portfolio_id"]).get_indexer(held["portfolio_id"])
        held, at, counts = held[at >= 0], at[at >= 0], chosen["days"].map(len).to_numpy(dtype=int)
        picked = np.zeros((len(chosen), len(matrix.dates)), dtype=bool)
        picked[np.repeat(np.arange(len(chosen)), counts), np.searchsorted(matrix.dates, np.concatenate([np.empty(0, np.int32), *chosen["days"]]))] = True
        total, weight = np.zeros(len(held)), held["weight"].to_numpy()
        for part, values, _ in _pieces(held, matrix.blocks(), matrix.dates):
            total[part] = (values * weight[part, None] * picked[at[part]]).sum(axis=1)
        return held[["portfolio_id", "symbol"]].assign(tail_days=counts[at], contribution=total / counts[at])

    return (held.select(piece, "*").repartition(2 * slices, "slice").groupBy("slice")
            .cogroup(chosen.select(piece, "portfolio_id", "days").repartition(2 * slices, "slice").groupBy("slice"))
            .applyInPandas(average, "portfolio_id bigint, symbol string, tail_days bigint, contribution double"))


def fund_gaps(days: DataFrame, holdings: DataFrame) -> DataFrame:
    """``portfolio_id, symbol, complete_days, missing_days, blocked_days`` of each holding.

    Of the dates on which any holding of the fund has a return: how many have
    one of every holding, how many lack this one's, and how many lack only
    this one's.  ``days`` and ``holdings`` are as in ``fund_series``, without weights.
    """
    matrix = DayMatrix(days)
    held = holdings.select("portfolio_id", "symbol")

    def count(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("portfolio_id", kind="stable")
        owner, funds = pd.factorize(held["portfolio_id"])
        present, size = np.zeros((len(funds), len(matrix.dates)), dtype=np.int32), np.bincount(owner)
        unpack = lambda bits: np.unpackbits(bits, axis=1, count=len(matrix.dates))
        for part, _, bitmaps in _pieces(held, matrix.blocks(), matrix.dates):
            start = np.flatnonzero(np.diff(owner[part], prepend=-1))
            present[owner[part[start]]] += np.add.reduceat(unpack(bitmaps), start, dtype=np.int32)
        any_, single = present > 0, (present > 0) & (present == size[:, None] - 1)
        has, others = np.zeros(len(held), dtype=int), np.zeros(len(held), dtype=int)
        for part, _, bitmaps in _pieces(held, matrix.blocks(), matrix.dates):
            own = unpack(bitmaps).astype(bool)
            has[part], others[part] = own.sum(axis=1), (own & single[owner[part]]).sum(axis=1)
        return held.assign(complete_days=(present == size[:, None]).sum(axis=1)[owner], missing_days=any_.sum(axis=1)[owner] - has,
                           blocked_days=single.sum(axis=1)[owner] - others)

    def count_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if held:
            yield count(pd.concat(held, ignore_index=True))

    return held.repartition(matrix.slices(held), "portfolio_id").mapInPandas(
        count_all, "portfolio_id bigint, symbol string, complete_days bigint, missing_days bigint, blocked_days bigint")


def series_rows(series: DataFrame) -> DataFrame:
    """``portfolio_id, idx, m, date, pct``: one row per complete date of ``fund_series``, numbered from 0 to m-1."""
    return (series.select("portfolio_id", F.size("days").cast("bigint").alias("m"), F.posexplode(F.arrays_zip("days", "pct")).alias("idx", "day"))
            .select("portfolio_id", F.col("idx").cast("bigint").alias("idx"), "m", F.date_from_unix_date("day.days").alias("date"), F.col("day.pct").alias("pct")))


def padded(arrays: Iterator[np.ndarray], fill: int) -> np.ndarray:
    """Arrays of different lengths as rows of one table."""
    arrays = list(arrays)
    table = np.full((len(arrays), max(map(len, arrays), default=0)), fill, dtype=np.int64)
    for row, values in zip(table, arrays):
        row[:len(values)] = values
    return table
