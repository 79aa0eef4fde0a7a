"""Targets, reruns and limits of the source mix."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskbands.llm.source_mix import apply_mix, cycled_weights, measure_sizes, mix_documents, mixed_words, plan_mix, share_targets


def test_targets_are_capped_and_reshared():
    assert share_targets({"a": 100, "b": 10, None: 90}, {"a": 1, "b": 2, None: 1}) == {"a": 85.0, "b": 30.0, None: 85.0}
    assert share_targets({"a": 0}, {"a": 1}) == {"a": 0.0} and share_targets({}, {}) == {}


def test_weights_follow_code_points_with_null_last():
    assert cycled_weights([None, "b", "Z", "é"]) == {"Z": 1, "b": 2, "é": 3, None: 1}


@pytest.fixture()
def rows():
    sizes = [(i * 37) % 90 + 1 for i in range(900)]
    made = [(i, "w " * n, ["a", "b", None][min(i % 7, 2)]) for i, n in enumerate(sizes)]
    return made + [(1000, None, "a"), (1001, "", "b"), made[5], made[5], (None, "w w", "b")]


def test_sources_meet_their_targets_and_reruns_agree(spark, documents, rows):
    def draw(df):
        sized = measure_sizes(df)
        return sorted((tuple(r) for r in apply_mix(sized, plan_mix(sized)).select("source", "doc_id", "_size", "target", "times").collect()), key=repr)
    drawn = draw(documents(rows))
    assert drawn == draw(documents(rows[::-1]).repartition(5)) and len(drawn) == len(rows)
    taken, targets = Counter(), {}
    for source, _, size, target, times in drawn:
        taken[source] += size * times
        targets[source] = target
        assert 0 <= times <= 3
    assert all(abs(taken[s] - targets[s]) <= 5 for s in targets)
    assert mix_documents(documents(rows)).count() == sum(r[-1] for r in drawn)


def test_priority_raises_the_chance(spark, documents):
    df = documents([(i, "w w w", "a" if i % 2 else "b") for i in range(2000)]).withColumn("p", F.when(F.col("doc_id") < 1000, 9.0).otherwise(1.0))
    taken = mix_documents(df, {"a": 1, "b": 3}, priority="p").where("source = 'a'")
    assert taken.where("p = 9").count() > 2 * taken.where("p = 1").count() > 0


def test_empty_table(spark, documents):
    assert mix_documents(documents([])).count() == 0


def test_few_long_documents_meet_their_target_by_an_exchange(spark, documents):
    rows = [(i, "w " * n, "a") for i, n in enumerate([500, 520, 560, 610, 640, 700, 750, 800])] + [(99, "w " * 5000, "b")]
    sized = measure_sizes(documents(rows))
    for share in 30, 40, 55:
        drawn = apply_mix(sized, plan_mix(sized, {"a": share, "b": 1000 - share * 4})).where("source = 'a'")
        target, taken, most = drawn.agg(F.first("target"), F.sum(F.col("_size") * F.col("times")), F.max("times")).first()
        assert abs(taken - target) < 260 and most <= 3


def test_columns_with_the_names_of_the_plan(spark, documents, documents_folder):
    named = documents([(1, "a b", "x"), (2, None, "y")]).selectExpr("*", "'own' AS target", "1 AS cut", "2 AS _size")
    assert mix_documents(named).columns == named.columns
    assert {r.target for r in mix_documents(named).collect()} == {"own"}
    folder = documents_folder([(1, "a b", "en", "x", 3, "own")], "doc_id long, text string, lang string, source string, n_chars long, target string")
    assert [tuple(r)[:6] for r in mixed_words(spark, folder).collect()] == [(1, "x", 2, 2, 2.0, 2)]
