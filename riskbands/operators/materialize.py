"""Materialising small derived tables and broadcasting them behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskbands.session import shared_dir

# Largest table that a join may broadcast, in rows and in bytes.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and cut its lineage.

    Used for derived tables that several later steps read (a symbol's
    daily history, a pass's draw counts): they are computed once, survive
    the loss of an executor, and give later joins their true size.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _size(column: Column, kind: DataType) -> Column:
    """Bytes of a value, about; values inside arrays count 8 each, or as many as they have fields."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    if isinstance(kind, ArrayType):
        fields = len(kind.elementType.fields) if isinstance(kind.elementType, StructType) else 1
        return F.greatest(F.size(column), F.lit(0)) * 8 * fields + 8
    return F.lit(8)


def fits_broadcast(lookup: DataFrame, row_limit: int | None = None) -> bool:
    """Whether a table has few enough rows and bytes to be sent to every task."""
    size = sum((_size(F.col(f"`{f.name}`"), f.dataType) for f in lookup.schema), F.lit(0))
    rows, size = lookup.agg(F.count("*"), F.coalesce(F.sum(size.cast("bigint")), F.lit(0))).first()
    return rows <= (BROADCAST_ROW_LIMIT if row_limit is None else row_limit) and size <= BROADCAST_BYTE_LIMIT


def lookup_join(df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner",
                row_limit: int | None = None, salts: int = 64) -> DataFrame:
    """Join ``df`` to a table with few rows per key, whatever the skew of ``df``'s keys.

    Up to ``row_limit`` rows (BROADCAST_ROW_LIMIT by default) and
    BROADCAST_BYTE_LIMIT bytes the lookup is broadcast.  Beyond that every
    lookup row is copied under ``salts`` salt numbers and each row of ``df``
    looks in the copy that its own hash picks, so the rows of one hot key
    spread over that many tasks; keys that are known to be even need one
    salt only.  ``how`` is ``inner`` or ``left``; rows of
    ``df`` keep their columns, the lookup adds its own.
    """
    on = list(on)
    if fits_broadcast(lookup, row_limit):
        return df.join(F.broadcast(lookup), on, how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")
