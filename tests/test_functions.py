import math
import random

from pyspark.sql import functions as F

from riskbands.functions.scalars import dollar_value, file_stem, strip_blank, to_basis_points


def test_basis_points_examples(spark):
    df = spark.createDataFrame([(0.001,), (-0.001,), (0.07,), (1.5,), (0.0,), (-9.960737025028877,)], "pct double")
    got = [r[0] for r in df.select(to_basis_points("pct")).collect()]
    assert got == [1, 0, 7, 150, 0, -996]


def test_basis_points_equal_literal_rounding(spark):
    rng = random.Random(7)
    values = [rng.uniform(-20, 20) for _ in range(20000)]
    values += [k / 100 + e for k in range(-300, 300) for e in (0.0, 1e-9, -1e-9, 4e-9, 5e-9, 6e-9)]
    df = spark.createDataFrame([(v,) for v in values], "pct double")
    rows = df.select(to_basis_points("pct").alias("fast"),
                     F.ceil(F.round(F.col("pct") * 100.0, 6)).cast("bigint").alias("exact")).collect()
    assert all(r.fast == r.exact for r in rows)


def test_dollar_values_round_halves_up(spark):
    df = spark.createDataFrame([(100000, -2.09), (100000, 0.04), (100000, 1.87), (100, -2.5), (100, 2.5)],
                               "total bigint, pct double")
    got = [r[0] for r in df.select(dollar_value("total", "pct")).collect()]
    assert got == [97910, 100040, 101870, 98, 103]


def test_file_stem_and_trim(spark):
    df = spark.createDataFrame([("landing/2024-01-03/ABCD.csv", "  QVX \r"), ("x.csv.csv", "\tA")], "p string, s string")
    rows = df.select(file_stem("p"), strip_blank("s")).collect()
    assert [tuple(r) for r in rows] == [("ABCD", "QVX"), ("x.csv", "A")]
    assert not math.isnan(0.0)
