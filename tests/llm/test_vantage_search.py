"""Exact search against brute force; recall with relaxed pruning."""

import numpy as np

from riskbands.llm import vantage_search
from riskbands.llm.vantage_search import VantageTree, build_trees, fit_cells, nearest_vectors, pair_up


def brute(ids, x, query, k):
    score = (x * x[ids == query][0]).sum(1)
    return [int(ids[i]) for i in np.lexsort((ids, -score)) if ids[i] != query][:k]


def test_tree_is_exact_at_one_and_near_above():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 8)) * rng.uniform(0.2, 2, size=(3000, 1))
    x[500:900] = x[500]  # many equal vectors
    ids = np.arange(3000)
    tree = VantageTree.build(ids, x)
    exact, best = tree.search(ids[::20], x[::20], 10, 1.0)
    assert [list(r) for r in exact] == [brute(ids, x, q, 10) for q in ids[::20]]
    _, relaxed = tree.search(ids[::20], x[::20], 10, 1.5)
    assert (relaxed >= best[:, -1:] - 1e-9).mean() >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 9.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, []), (None, [1.0, 1.0]), (9, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in nearest_vectors(df, df.where("vec_id in (0, 3, 4, 9)"), k=5).collect())
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.5)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(df, df).count() == 0


def clustered(spark, rng):
    """Made-up vectors of length one around 40 centres, a third of them equal."""
    x = np.repeat(rng.normal(size=(40, 12)) * 5, 100, axis=0) + rng.normal(size=(4000, 12)) * 0.1
    x[rng.permutation(4000)[:1300]] = x[7]
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    return x, rows, rows.where("vec_id % 20 = 0")


def test_clustered_vectors_leave_out_most_shards_and_stay_exact(spark, monkeypatch):
    for name, size in (("SHARD_ROWS", 200), ("BLOCK_ROWS", 20), ("LEAF_ROWS", 16), ("SAMPLE_ROWS", 2000)):
        monkeypatch.setattr(vantage_search, name, size)
    x, rows, queries = clustered(spark, np.random.default_rng(3))
    ids, got = np.arange(len(x)), {}
    for r in nearest_vectors(rows, queries, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: brute(ids, x, q, 10) for q in range(0, len(x), 20)}

    ready = rows.selectExpr("vec_id AS id", "embedding AS vector")
    cells = fit_cells(ready)
    trees = build_trees(ready, cells).cache()
    blocks, pairs = pair_up(trees, ready.where("id % 20 = 0"), cells, 10, 1.0)
    assert pairs.count() < 0.5 * trees.count() * blocks.count()
