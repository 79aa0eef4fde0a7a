"""What several days ahead may bring: the exact distribution of a sum of daily draws."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskbands.operators.resample import BAND_LEVELS, BAND_NAMES, whole_basis_points

SLACK = 1e-9  # of a chance, for the rounding of the transform
MAX_RANGE = 4_000_000  # basis points between a fund's best and worst day


def sum_quantiles(values: np.ndarray, draws: int, levels: tuple[float, ...] = BAND_LEVELS) -> list[int]:
    """The smallest sums of ``draws`` independent picks from ``values`` that are not exceeded with the given chances.

    The chances of one pick are transformed, raised to the power and
    transformed back, which is the convolution of all picks.
    """
    low = int(values.min())
    steps = values - low
    unit = max(1, int(np.gcd.reduce(steps)))
    chances = np.bincount(steps // unit) / len(values)
    size = draws * (len(chances) - 1) + 1
    padded = 1 << (size - 1).bit_length()
    reached = np.cumsum(np.fft.irfft(np.fft.rfft(chances, padded) ** draws, padded)[:size]) if padded > 1 else np.ones(1)
    return [draws * low + unit * int(min(np.searchsorted(reached, level - SLACK), size - 1)) for level in levels]


def horizon_sums(series: DataFrame, draws: int) -> DataFrame:
    """``portfolio_id, p05, p50, p95``: percentiles, in basis points, of a fund's return over ``draws`` days.

    ``series`` has ``portfolio_id, pct``.  Each day ahead is drawn from all of
    the fund's days with equal chances, and returns add up.  A fund whose days
    lie more than ``MAX_RANGE`` basis points apart fails the job, naming it.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for fund, pct in zip(batch["portfolio_id"], batch["pct"]):
                values = whole_basis_points(pct)
                if values.max() - values.min() > MAX_RANGE:
                    raise ValueError(f"daily returns of portfolio {fund} lie {values.max() - values.min()} basis points apart")
                rows.append((fund, *sum_quantiles(values, draws)))
            yield pd.DataFrame(rows, columns=["portfolio_id", *BAND_NAMES])

    return series.select("portfolio_id", "pct").mapInPandas(add, "portfolio_id bigint, p05 bigint, p50 bigint, p95 bigint")
