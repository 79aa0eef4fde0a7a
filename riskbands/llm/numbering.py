"""Number the rows of a table in order, group by group, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbands.operators.materialize import lookup_join, materialize

PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition above these bits


def number_rows(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, from 0 within each ``group`` by ``order``, and ``group_size``.

    Rows are range-partitioned and sorted once, whatever the size of a group.
    What joins the partitions is a small table with a row per group and
    partition.  ``group`` must not be null; rows equal in ``group`` and
    ``order`` get their numbers in any order.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    ranged = materialize(rows.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
                         .withColumn("_row", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright("_row", PARTITION_SHIFT)))
    of_group = Window.partitionBy(group)
    before = of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .withColumn("group_size", F.sum("_n").over(of_group)).drop("_n"))
    return (lookup_join(ranged, materialize(parts), [group, "_part"], salts=1)
            .withColumn("pos", F.col("_row") - F.col("_first") + F.col("_before"))
            .select(*rows.columns, "pos", "group_size"))
