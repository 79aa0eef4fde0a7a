"""Nearest vectors by inner product, from vantage-point trees over shards.

A tree node picks a vantage point and splits its vectors by distance from it
into a near and a far half.  For a query at distance ``d`` from the vantage
point, the triangle inequality bounds how close any vector of a half can be;
halves that can't beat the query's current k-th best are skipped.  ``prune``
multiplies that bound: 1 gives the exact answer, more skips more and may miss
some neighbours.

The top of the tree is fitted on a bounded random sample (``SAMPLE_ROWS``) and
deals all vectors into cells; each cell is cut into shards of ``SHARD_ROWS``,
and each shard gets a tree of its own.  A query's k-th best product in the
sample is one that its answer must reach, so a query meets only the cells that
can hold such a vector.  How many that are depends on the data: clusters of
vectors of about equal length leave most cells out, evenly scattered vectors of
many components none.

Inner products don't obey the triangle inequality.  Each vector therefore
gets one more component that lifts it to the length of the longest; there, the
nearest vectors by distance are those with the largest products.

Queries of neighbouring cells travel together in blocks, so every task holds
one tree and one block, and a query's results from all shards meet only as its
best ``k`` each.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.operators.materialize import lookup_join, materialize
from riskbands.tables import read_table

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
LEAF_ROWS = 128
SAMPLE_ROWS = 8192  # vectors that the cells are fitted on
CELL_SAMPLE = 8  # the fewest of them that a cell is made for


@dataclass
class VantageTree:
    """Vectors in tree order, and the nodes that split them."""

    ids: np.ndarray
    vectors: np.ndarray
    lift: np.ndarray  # the component that makes all vectors equally long
    reach: float  # their length
    nodes: dict[tuple[int, int], tuple[int, np.ndarray, float, float, float]]  # middle, vantage point, its lift, ends of the halves

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
        squares = (vectors ** 2).sum(1)
        reach = float(np.sqrt(squares.max()))
        lift = np.sqrt(np.maximum(reach ** 2 - squares, 0))
        order, nodes, todo = np.argsort(ids, kind="stable"), {}, [(0, len(ids))]
        while todo:
            start, end = todo.pop()
            if end - start <= LEAF_ROWS:
                continue
            part = order[start:end]
            distance = cls._distances(vectors[part], lift[part], vectors[part[0]], lift[part[0]])
            far = int(part[np.argmax(distance)])  # a point at the edge splits better
            distance = cls._distances(vectors[part], lift[part], vectors[far], lift[far])
            half = len(part) // 2
            split = np.argpartition(distance, half)
            order[start:end] = part[split]
            nodes[start, end] = (start + half, vectors[far], float(lift[far]),
                                 float(distance[split[:half]].max()), float(distance[split[half:]].min()))
            todo += [(start, start + half), (start + half, end)]
        return cls(ids[order], vectors[order], lift[order], reach, nodes)

    @staticmethod
    def _distances(vectors: np.ndarray, lift: np.ndarray | float, point: np.ndarray, point_lift: float) -> np.ndarray:
        return np.sqrt(((vectors - point) ** 2).sum(1) + (lift - point_lift) ** 2)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, prune: float,
               floor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of each query's ``k`` best vectors, itself left out; -1 and -inf fill up.

        Vectors with a product below the query's ``floor`` may be left out.
        """
        floor = np.full(len(ids), -np.inf) if floor is None else floor
        best = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), -1, dtype=np.int64)
        squares = (queries ** 2).sum(1)

        def visit(start: int, end: int, who: np.ndarray) -> None:
            if not len(who):
                return
            node = self.nodes.get((start, end))
            if node is None:
                self._scan(start, end, who, ids, queries, best, found, floor)
                return
            middle, point, lift, near_end, far_start = node
            distance = self._distances(queries[who], 0.0, point, lift)
            first = distance <= (near_end + far_start) / 2

            def worth(select: np.ndarray, least: np.ndarray) -> np.ndarray:
                least_product = np.maximum(best[who, -1], floor[who])
                limit = np.sqrt(np.maximum(squares[who] + self.reach ** 2 - 2 * least_product, 0))
                return who[select & (prune * least <= limit * (1 + 1e-9) + 1e-12)]

            visit(start, middle, who[first])
            visit(middle, end, who[~first])
            visit(middle, end, worth(first, far_start - distance))
            visit(start, middle, worth(~first, distance - near_end))

        visit(0, len(self.ids), np.arange(len(ids)))
        return found, best

    def _scan(self, start: int, end: int, who: np.ndarray, ids: np.ndarray, queries: np.ndarray,
              best: np.ndarray, found: np.ndarray, floor: np.ndarray) -> None:
        """Compare queries with all vectors of a leaf and keep the best; equal products go to the smaller id."""
        own = self.ids[start:end]
        rough = queries[who] @ self.vectors[start:end].T
        limit = np.maximum(best[who, -1], floor[who])
        keep = (rough >= (limit - 1e-9 * (1 + np.abs(np.where(np.isfinite(limit), limit, 0))))[:, None]) & (own != ids[who][:, None])
        rows = np.flatnonzero(keep.any(1))
        if not len(rows):
            return
        row, column = np.nonzero(keep[rows])
        exact = np.full((len(rows), len(own)), -np.inf)
        # a product of its own for each pair, so that equal vectors get equal products
        exact[row, column] = (queries[who[rows[row]]] * self.vectors[start + column]).sum(1)
        scores = np.hstack([best[who[rows]], exact])
        names = np.hstack([found[who[rows]], np.broadcast_to(own, exact.shape)])
        order = np.lexsort((names, -scores), axis=-1)[:, :best.shape[1]]
        best[who[rows]] = np.take_along_axis(scores, order, axis=1)
        found[who[rows]] = np.take_along_axis(names, order, axis=1)


@dataclass
class Cells:
    """The top of the tree: a complete binary tree of vantage points whose leaves are cells.

    Node ``i`` has the nodes ``2i + 1`` and ``2i + 2`` below it.  All vectors
    are lifted to the length ``reach``.
    """

    ids: np.ndarray  # of the sample
    sample: np.ndarray
    reach: float
    depth: int
    points: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, sample: np.ndarray, reach: float, depth: int) -> Cells:
        inner = 2 ** depth - 1
        cells = cls(ids, sample, reach, depth, np.zeros((inner, sample.shape[1] + 1)), np.full(inner, np.inf))
        members = {0: cells.lifted(sample)}
        for node in range(inner):
            near = members.pop(node)
            far = near[:0]
            if len(near):
                edge = near[np.argmax(np.linalg.norm(near - near[0], axis=1))]
                distance = np.linalg.norm(near - edge, axis=1)
                cells.points[node], cells.cuts[node] = edge, np.median(distance)
                near, far = near[distance <= cells.cuts[node]], near[distance > cells.cuts[node]]
            members[2 * node + 1], members[2 * node + 2] = near, far
        return cells

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(self.reach ** 2 - (vectors ** 2).sum(1), 0))])

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and its distances from the vantage points on the way there."""
        lifted, node = self.lifted(vectors), np.zeros(len(vectors), dtype=int)
        way = np.empty((len(vectors), self.depth))
        for level in range(self.depth):
            way[:, level] = np.linalg.norm(lifted - self.points[node], axis=1)
            node = 2 * node + 1 + (way[:, level] > self.cuts[node])
        return node - len(self.cuts), way

    def floors(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """A product that each query's ``k``-th best vector reaches, by the sample; -inf if that is too small."""
        if len(self.ids) <= k:
            return np.full(len(ids), -np.inf)
        products = np.where(self.ids == ids[:, None], -np.inf, queries @ self.sample.T)
        kth = np.partition(products, -k, axis=1)[:, -k]
        return np.where(np.isfinite(kth), kth - 1e-9 * (1 + np.abs(kth)), kth)

    def within(self, queries: np.ndarray, floor: np.ndarray, ranges: dict[int, tuple[np.ndarray, np.ndarray]],
               prune: float) -> list[int]:
        """Cells that can hold a vector whose product with any of the queries reaches its floor.

        ``ranges`` has for each filled cell the least and the largest
        distances of its vectors from the vantage points above it.
        """
        flat = np.column_stack([queries, np.zeros(len(queries))])
        distance = np.stack([np.linalg.norm(flat - p, axis=1) for p in self.points], 1) if self.depth else None
        limit = np.sqrt(np.maximum((queries ** 2).sum(1) + self.reach ** 2 - 2 * floor, 0)) + 1e-6 * self.reach
        found = []
        for cell, (low, high) in ranges.items():
            above = [((cell + 2 ** self.depth) >> (self.depth - level)) - 1 for level in range(self.depth)]
            least = np.maximum(distance[:, above] - high, low - distance[:, above]).max(1) if above else np.zeros(len(queries))
            if (prune * least <= limit).any():
                found.append(cell)
        return found


def usable(vector: Column) -> Column:
    """Neither null nor zero nor empty, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_cells(rows: DataFrame) -> dict[int, Cells]:
    """Cells for each number of components in a random sample of ``id, vector``; about one for each shard."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = rows.agg(F.count("*"), F.max(square)).first()
    if not count:
        return {}
    share = min(1.0, SAMPLE_ROWS / count)
    sample = rows.sample(share, seed=1).limit(2 * SAMPLE_ROWS).toPandas()
    fitted = {}
    for width, part in sample.groupby(sample["vector"].map(len)):
        cells = min(len(part) / share / SHARD_ROWS, len(part) / CELL_SAMPLE)
        fitted[int(width)] = Cells.fit(part["id"].to_numpy(np.int64), np.stack(part["vector"].to_list()).astype(float),
                                       float(np.sqrt(longest)), int(np.log2(max(1, cells))))
    return fitted


def _dealt(rows: DataFrame, cells: dict[int, Cells], size: int, levels: int | None = None) -> DataFrame:
    """Add ``width``, ``cell`` and ``part``: rows by cell, large cells in parts of about ``size`` rows.

    With ``levels``, cells that share so many upper levels of the tree count as one.
    """
    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        result = pd.Series(0, index=vectors.index)
        for width, part in vectors.groupby(vectors.map(len)):
            if width in cells:
                top = cells[width]
                place, _ = top.place(np.stack(part.to_list()).astype(float))
                result[part.index] = place >> max(0, top.depth - (top.depth if levels is None else levels))
        return result

    placed = rows.withColumn("width", F.size("vector")).withColumn("cell", cell_of("vector"))
    parts = placed.groupBy("width", "cell").agg(F.ceil(F.count("*") / size).alias("parts"))
    return (lookup_join(placed, materialize(parts), ["width", "cell"])
            .withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.col("parts")).cast("int")).drop("parts"))


def build_trees(rows: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """``width, cell, part, tree, low, high``: a pickled tree for each shard of ``id, vector``.

    ``low`` and ``high`` are the least and the largest distances of its
    vectors from the vantage points above the cell.
    """
    def build(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"].to_list()).astype(float)
        first = group.iloc[0]
        way = cells[first["width"]].place(vectors)[1] if first["width"] in cells else np.empty((1, 0))
        tree = VantageTree.build(group["id"].to_numpy(np.int64), vectors)
        return pd.DataFrame({"width": [first["width"]], "cell": [first["cell"]], "part": [first["part"]],
                             "tree": [pickle.dumps(tree)], "low": [way.min(0)], "high": [way.max(0)]})

    return _dealt(rows, cells, SHARD_ROWS).groupBy("width", "cell", "part").applyInPandas(
        build, "width int, cell int, part int, tree binary, low array<double>, high array<double>")


def cell_ranges(trees: DataFrame, cells: dict[int, Cells]) -> dict[int, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """By width and cell, the ranges of distances that ``Cells.within`` needs; as many as there are fitted cells."""
    levels = max((top.depth for top in cells.values()), default=0)
    bounds = [f(F.get(c, F.lit(i))) for c, f in (("low", F.min), ("high", F.max)) for i in range(levels)]
    ranges = {}
    for width, cell, *ends in trees.where(F.col("width").isin(list(cells))).groupBy("width", "cell").agg(F.count("*"), *bounds).collect():
        depth = cells[width].depth
        ranges.setdefault(width, {})[cell] = np.array(ends[1:][:depth]), np.array(ends[1:][levels:levels + depth])
    return ranges


def pair_up(trees: DataFrame, queries: DataFrame, cells: dict[int, Cells], k: int, prune: float) -> tuple[DataFrame, DataFrame]:
    """Blocks of queries (``width, block, queries``), and the shards that each must meet (``width, block, cell, part``)."""
    ranges = cell_ranges(trees, cells)
    levels = int(np.log2(max(1, queries.count() / BLOCK_ROWS)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        ids, points = group["id"].to_numpy(np.int64), np.stack(group["vector"].to_list()).astype(float)
        first = group.iloc[0]
        floor, meets = np.full(len(ids), -np.inf), [0]
        if first["width"] in cells:
            top = cells[first["width"]]
            floor = np.concatenate([top.floors(ids[i:i + 512], points[i:i + 512], k) for i in range(0, len(ids), 512)])
            meets = top.within(points, floor, ranges.get(first["width"], {}), prune)
        return pd.DataFrame({"width": [first["width"]], "block": [f"{first['cell']}.{first['part']}"],
                             "queries": [pickle.dumps((ids, points, floor))], "meets": [meets]})

    blocks = materialize(_dealt(queries, cells, BLOCK_ROWS, levels).groupBy("width", "cell", "part").applyInPandas(
        pack, "width int, block string, queries binary, meets array<int>"))
    pairs = (blocks.select("width", "block", F.explode("meets").alias("cell"))
             .join(trees.select("width", "cell", "part"), ["width", "cell"]))
    return blocks.drop("meets"), materialize(pairs)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, prune: float = 1.0) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``.  Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do rows without
    an id; vectors are compared with those of the same number of components.
    A query isn't compared with rows of its own id.  Scores are computed
    in double precision, ties go to the smaller id, and a query with fewer than ``k``
    candidates gets them all.
    """
    ready = lambda df: (df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                        .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    cells = fit_cells(ready(vectors))
    trees = materialize(build_trees(ready(vectors), cells))
    blocks, pairs = pair_up(trees, ready(queries), cells, k, prune)
    # each pair of a tree and a block gets a place of its own
    pair, tasks = ["width", "cell", "part", "block"], max(1, min(pairs.count(), 100_000))
    work = (trees.select("width", "cell", "part", "tree").join(pairs, ["width", "cell", "part"]).repartition(tasks, *pair)
            .join(blocks.join(pairs, ["width", "block"]).repartition(tasks, *pair), pair))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"]):
                ids, points, floor = pickle.loads(block)
                found, scores = pickle.loads(tree).search(ids, points, k, prune, floor)
                hit = np.isfinite(scores)
                yield pd.DataFrame({"query_id": np.repeat(ids, hit.sum(1)), "vec_id": found[hit], "score": scores[hit]})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (work.select("tree", "queries").mapInPandas(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str, prune: float = 1.0) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(rows, rows.where(F.col("vec_id") % 20 == 0), k=20, prune=prune)
