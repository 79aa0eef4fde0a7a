"""Scalar column functions.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_basis_points(pct: Column | str) -> Column:
    """Round a percent return *up* to whole basis points, as BIGINT.

    The value is ``ceil(round(pct * 100, 6))``: rounding to six places
    first keeps representation noise (0.07 * 100 = 7.000000000000001) from
    adding a basis point.  0.001 gives 1, -0.001 gives 0, 0.07 gives 7.

    Spark rounds doubles through BigDecimal, which costs several times a
    plain ``ceil``.  The two differ only when ``x = pct * 100`` lies less
    than half a millionth above an integer, where the rounding lands on
    that integer; so that case takes ``floor(x)``, the rest ``ceil(x)``,
    and only values within an ulp-wide band of the exact half fall back to
    the literal ``round``.
    """
    x = _col(pct) * F.lit(100.0)
    below = F.floor(x)
    frac = x - below
    exact = F.ceil(F.round(x, 6))
    fast = F.when((frac > F.lit(0.0)) & (frac < F.lit(5e-7)), below).otherwise(F.ceil(x))
    near_half = F.abs(frac - F.lit(5e-7)) < F.lit(1e-12) + F.abs(x) * F.lit(1e-15)
    return F.when(near_half, exact).otherwise(fast).cast("bigint")


def dollar_value(total: Column | str, pct: Column | str) -> Column:
    """Fund value after a move of ``pct`` percent, in whole dollars.

    ``total + floor(round(total * pct / 100, 6) + 0.5)``: halves go toward
    plus infinity, so dollar changes of -2.5 and 2.5 give -2 and 3.
    """
    total = _col(total)
    change = F.floor(F.round(total * _col(pct) / F.lit(100.0), 6) + F.lit(0.5))
    return (total + change).cast("bigint")


def computed_once(column: Column) -> Column:
    """``column`` as a generated one.

    Spark copies a plain column into every expression that uses it, filters
    included; a generated one is computed once per row.
    """
    return F.explode(F.array(column))


def strip_blank(c: Column | str) -> Column:
    """Trim all leading and trailing white space, carriage returns included."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r"))


def file_stem(path: Column | str, suffix: str = ".csv") -> Column:
    """Last path segment with a final ``suffix`` removed, case kept.

    ``landing/2024-01-03/ABCD.csv`` gives ``ABCD``.
    """
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.regexp_replace(name, _regex_quote(suffix) + "$", "")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
