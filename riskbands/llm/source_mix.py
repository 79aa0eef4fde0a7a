"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  Where the target is more than the
source holds, each document is first taken a whole number of times; the rest
is a sample in which no document occurs twice.  For that, each document
draws a number ``u`` and is ranked by its random odds ``u / (1 - u)`` over
its inclusion odds, and documents are taken in this order until the words
left over are used up: a sample of fixed size with unequal chances, where a
higher ``priority`` multiplies a document's inclusion odds.  The last places
go to documents whose lengths use up what is still missing, and where none fits,
one document of the sample is exchanged for one that brings the sum nearest.

Ranks are never computed over a whole source.  The transformed rank lies
between 0 and 1; words are summed per source and bin of that range, the bin
in which the target falls is found on these sums, and only its documents are
put in order.  The number of bins grows with the square root of the rows, so
the table of sums and the documents of one bin both stay small.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.llm.text import count_words
from riskbands.operators.materialize import lookup_join, materialize
from riskbands.tables import read_table

MAX_REPEATS = 3
WEIGHT_CYCLE = (1, 2, 3)
MEASURED = ("doc_id", "_tag", "_size", "_priority", "_source")


def cycled_weights(sources: list[str | None], cycle: tuple[int, ...] = WEIGHT_CYCLE) -> dict[str | None, float]:
    """Weights that repeat ``cycle`` over the sources in code point order, null last."""
    ordered = sorted((s for s in sources if s is not None), key=lambda s: [ord(c) for c in s])
    ordered += [None] * (None in sources)
    return {s: float(cycle[i % len(cycle)]) for i, s in enumerate(ordered)}


def share_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                  max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Split the sum of all sizes by weight, none above ``max_repeats`` times its source.

    What a capped source can't take is shared out again by weight among the
    others until none is above its cap.  Sources without words get 0.
    """
    left, targets = float(sum(sizes.values())), {}
    open_ = {s for s in sizes if weights.get(s, 0) > 0}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > max_repeats * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / total for s in open_}
            break
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def pareto_rank(chance: Column, priority: Column, *key: Column | str) -> Column:
    """Rank of a document between 0 and 1: q / (1 + q) for q = random odds over inclusion odds.

    ``u`` comes from a hash of ``key``, so a repeated run ranks alike.  Low ranks are taken first.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *key), 11).cast("double") + 0.5) / float(1 << 53)
    against = u * (1 - chance)
    return against / (against + (1 - u) * chance * priority)


def _targets(sized: DataFrame, weights: Mapping[str | None, float] | None, max_repeats: int) -> tuple[DataFrame, int]:
    """A row per source: its size, target, whole copies, and words left to sample; and the number of rows."""
    spark = sized.sparkSession
    totals = sized.groupBy("_source").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).select("_source.source", "size", "n").collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = share_targets(sizes, weights or cycled_weights(list(sizes)), max_repeats)
    rows = []
    for source, size in sizes.items():
        copies = min(max_repeats, int(targets[source] // size)) if size else 0
        rows.append((source, int(size), targets[source], copies, targets[source] - copies * size))
    table = spark.createDataFrame(rows, "source string, source_size long, target double, copies int, rest double")
    return table.withColumn("_source", F.struct("source")).drop("source"), sum(r["n"] for r in totals)


def measure_sizes(docs: DataFrame, priority: str | None = None) -> DataFrame:
    """Add what the draw needs to know of each document: words, a hash of the text, priority, source as a join key."""
    return (docs.withColumn("_size", count_words(F.col("text"))).withColumn("_tag", F.xxhash64("text"))
            .withColumn("_priority", F.coalesce(F.col(priority).cast("double"), F.lit(1.0)) if priority else F.lit(1.0))
            .withColumn("_source", F.struct("source")))


def _order(rank: Column | str = "rank") -> Column:
    rank = F.col(rank) if isinstance(rank, str) else rank
    return F.struct(rank.alias("rank"), F.col("doc_id").alias("doc_id"), F.col("_tag").alias("tag"))


def plan_mix(sized: DataFrame, weights: Mapping[str | None, float] | None = None,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """A row per source that settles which documents the mix takes.

    ``sized`` comes from ``measure_sizes`` and is read several times.  The
    row has the source's size and target, the whole copies of each document,
    the last place in the order of ranks that the sample takes (``cut``), and
    the documents that fill it up (``fill``) or leave it again (``gone``).  The list of sources goes through
    the driver; it is the mix's recipe and not a table of data.
    """
    targets, n = _targets(sized, weights, max_repeats)
    bins = max(64, math.isqrt(n))
    sampled = materialize(
        lookup_join(sized.where(F.col("_size") > 0).select("doc_id", "_tag", "_size", "_priority", "_source"), targets, ["_source"])
        .where(F.col("rest") > 0).withColumn("order", _order(_rank()))
        .withColumn("bin", F.least(F.floor(F.col("order.rank") * bins), F.lit(bins - 1)).cast("int"))
        .select("_source", "rest", "bin", "order", F.col("_size").alias("size")))

    sums = sampled.groupBy("_source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("words").over(
        Window.partitionBy("_source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edges = materialize(sums.withColumn("before", before)
                        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
                        .select("_source", F.col("bin").alias("edge"), "before"))

    in_bin = Window.partitionBy("_source", "bin").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = (lookup_join(sampled, edges, ["_source"]).where(F.col("bin") == F.col("edge"))
               .withColumn("words", F.col("before") + F.sum("size").over(in_bin)))
    fits = F.col("words") <= F.col("rest")
    # without a document of this bin the cut lies at the bin's lower end
    start = F.struct((F.first("edge") / bins).alias("rank"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("tag"))
    cuts = materialize(at_edge.groupBy("_source").agg(
        F.coalesce(F.max(F.when(fits, F.col("order"))), start).alias("cut"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("words"))), F.first("before"))).alias("missing")))

    ranked = lookup_join(sampled, cuts.drop("missing"), ["_source"]).select("_source", "order", "size", (F.col("order") <= F.col("cut")).alias("taken"))
    return materialize(targets.join(cuts.drop("missing"), "_source", "left")
                       .join(_last_places(ranked, cuts), "_source", "left"))


def _rank() -> Column:
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.try_divide("rest", "source_size")))
    return pareto_rank(chance, F.col("_priority"), "doc_id", "_tag")


def _last_places(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """``_source, fill, gone``: documents that use up the words still missing after the sample's cut.

    The longest that fits is taken, twice if possible, and then the one
    that comes nearest, if that is nearer than taking none.  In the end one
    document may be exchanged (``gone``), if that is nearer still.
    """
    spark = ranked.sparkSession
    state = cuts.select("_source.source", "missing").collect()
    missing = {r["source"]: r["missing"] for r in state}
    picked, gone = ({r["source"]: [] for r in state} for _ in range(2))
    order = "array<struct<rank: double, doc_id: bigint, tag: bigint>>"
    table = lambda: spark.createDataFrame([((s,), missing[s], picked[s], gone[s]) for s in missing],
                                          f"_source struct<source: string>, missing double, fill {order}, gone {order}")
    for nearest in (False, False, True):
        pool = lookup_join(ranked.where("NOT taken"), table(), ["_source"]).where(~F.array_contains("fill", F.col("order")))
        gap = F.abs(F.col("missing") - F.col("size"))
        fits = gap < F.col("missing") if nearest else F.col("size") <= F.col("missing")
        best = pool.where(fits).groupBy("_source").agg(F.min(F.struct(gap.alias("gap"), "size", "order")).alias("b"))
        for r in best.select("_source.source", "b.size", "b.order.*").collect():
            missing[r["source"]] -= r["size"]
            picked[r["source"]].append((r["rank"], r["doc_id"], r["tag"]))
    for r in _best_exchange(ranked, table()).collect():
        picked[r["source"]].append(tuple(r["new"]))
        gone[r["source"]].append(tuple(r["old"]))
    return table().drop("missing")


def _best_exchange(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """``source, old, new``: the exchange that brings each source nearest to its target, if any comes nearer.

    One document of each length stands for all.  A length that leaves makes
    room for itself and the missing words; its best successor is next to that sum in the order of lengths.
    """
    lengths = (lookup_join(ranked, state, ["_source"]).where(~F.array_contains("fill", F.col("order")))
               .groupBy("_source", "taken", "missing", "size").agg(F.min("order").alias("order"))
               .withColumn("room", F.col("size") + F.when(F.col("taken"), F.col("missing")).otherwise(0.0)))
    free = F.when(~F.col("taken"), F.struct("size", "order"))
    of_source = Window.partitionBy("_source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beside = [F.last(free, ignorenulls=True).over(of_source.orderBy(by, "taken")) for by in (F.asc("room"), F.desc("room"))]
    return (lengths.withColumn("beside", F.array(*beside)).where("taken").withColumn("new", F.explode("beside")).where("new IS NOT NULL")
            .withColumn("gap", F.abs(F.col("room") - F.col("new.size"))).where(F.col("gap") < F.abs("missing"))
            .groupBy("_source").agg(F.min(F.struct("gap", F.col("order").alias("old"), F.col("new.order").alias("new"))).alias("best"))
            .select("_source.source", "best.old", "best.new"))


def apply_mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times``, how often the mix takes each document, to measured documents."""
    joined = lookup_join(sized, plan, ["_source"])
    sampled = (F.col("_size") > 0) & (F.col("rest") > 0) & (
        ((_order(_rank()) <= F.col("cut")) & ~F.array_contains("gone", _order(_rank()))) | F.array_contains("fill", _order(_rank())))
    return joined.withColumn("times", F.col("copies") + F.coalesce(sampled, F.lit(False)).cast("int"))


def mix_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                  max_repeats: int = MAX_REPEATS, priority: str | None = None) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as drawn, with its own columns.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Null is a source of
    its own.  Documents without words are taken with the whole copies of
    their source only.  Rows that repeat id and text are drawn alike.
    ``weights`` are by source (default: 1, 2, 3 in turn); sources left out
    get nothing.  Texts are neither shuffled nor stored: each row's draw
    follows from its own hash and its source's row of the plan.
    """
    sized = measure_sizes(docs.withColumn("_row", F.struct(*docs.columns)), priority).select("_row", *MEASURED)
    drawn = apply_mix(sized, plan_mix(materialize(sized.drop("_row")), weights, max_repeats))
    return drawn.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("_row.*")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes of each row of ``documents``."""
    sized = materialize(measure_sizes(read_table(spark, tables_dir, "documents")).select("source", *MEASURED))
    return apply_mix(sized, plan_mix(sized)).select(
        "doc_id", "source", F.col("_size").alias("size"), "source_size", "target", (F.col("times") * F.col("_size")).alias("taken"))
