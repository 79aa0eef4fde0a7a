"""Find groups of near copies with MinHash bands and odd sketches.

A document is its set of distinct word shingles.  Two documents are linked
if their sets' Jaccard similarity reaches a threshold, and documents that
links connect form a group, of which one stays.

* Equal sets are one node from the start, so exact copies cost nothing more.
* MinHash samples of a set are cut into bands; nodes that agree in a whole
  band share a bucket and may be similar.
* A finer MinHash sample, the smallest hash in each of 1024 ranges, is folded
  into an odd sketch: each sample flips one bit of a bitmap.  The ones of two
  sketches' XOR tell how many samples differ, which estimates high
  similarities closely and rules out most candidates at 256 bytes a node.
* Pairs that remain are confirmed on the full sets.

A bucket of many similar nodes isn't expanded into its pairs.  Its nodes are
compared with a few centres first: each node with one centre, which joins most
of them into one group, and then with the others that this left apart.
What is left are pairs from different groups in buckets of five nodes or
more; their sketches are all compared in blocks, and full sets only where
these allow a link.
A full set is sent straight to the places where it is compared, and no further.
No link that could join two groups is left out, other than by a missed band:
at the threshold 0.8 that happens to one pair in 200,000, and the sketches
rule out fewer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.operators.materialize import lookup_join, materialize
from riskbands.tables import read_table

BAND_ROWS, BANDS = 6, 40
SAMPLES = BAND_ROWS * BANDS
RANGES = 1024  # of hashes, each with one sample for the sketch
SKETCH_BITS = 2048
SIGMAS = 5  # standard deviations that an estimate may lie below the threshold
CENTRES = 3
BLOCK_NODES = 1000  # compared with as many others at once
BLOCK_SHINGLES = 4_000_000  # 32 MB
HUB_PAIRS = 256  # compared with one copy of a set
PAIRS_PER_NODE = 8  # beyond as many candidates, nodes are compared in blocks instead of pair by pair
LOOKUP_ROWS = 200_000  # of a table that is broadcast; several are in the driver's memory at a time
KEPT_WORDS = 400_000
KEPT_BYTES = 40  # longer words aren't kept
BLOCK = 1024  # shingles hashed at once

_rng = np.random.default_rng(7)
MULTIPLIERS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of a splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Shingles of ``words`` words, A to Z in lower case; the whole sequence if it is shorter."""
        hashes = []
        for word in (text or "").encode("utf-8", "surrogatepass").lower().split():
            value = self.known.get(word)
            if value is None:
                value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                if len(self.known) < KEPT_WORDS and len(word) <= KEPT_BYTES:
                    self.known[word] = value
            hashes.append(value)
        if not hashes:
            return np.empty(0, dtype=np.uint64)
        h = np.array(hashes, dtype=np.uint64)
        size = min(self.words, len(h))
        out = np.full(len(h) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            out = mix(out + h[i:len(h) - size + 1 + i])
        return np.unique(out)


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``SAMPLES`` hash functions."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(x), BLOCK):
        np.minimum(out, np.multiply.outer(x[start:start + BLOCK], MULTIPLIERS).min(axis=0), out=out)
    return out


def odd_sketch(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of samples, and the parity of those that hash to each of ``SKETCH_BITS`` bits, as signed words."""
    x = np.sort(mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)))
    ranges = x >> np.uint64(54)
    samples = x[np.flatnonzero(np.diff(ranges, prepend=np.uint64(RANGES)))]
    bits = (mix(samples) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return len(samples), np.packbits((np.bincount(bits, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band; equal only for equal samples in the same band."""
    rows = samples.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mix(key + rows[:, i])
    return key.view(np.int64)


def node_of(shingles: np.ndarray) -> int:
    """One number for the whole set."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, tag, n_shingles, node, bands, samples, sketch`` of every row; node and the rest are null without words."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, rows = batch.iloc[start:start + 1000], []
                for text in part["text"]:
                    found = shingler(text)
                    if len(found):
                        rows.append((len(found), node_of(found), band_keys(min_samples(found)), *odd_sketch(found)))
                    else:
                        rows.append((0, None, None, None, None))
                sizes, nodes, bands, samples, sketches = zip(*rows)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "tag": part["tag"].array, "n_shingles": sizes,
                    "node": pd.array(nodes, dtype="Int64"),  # a column with gaps would turn into floats
                    "bands": bands, "samples": pd.array(samples, dtype="Int32"), "sketch": sketches})

    return docs.select("doc_id", F.xxhash64("text").alias("tag"), "text").mapInPandas(
        sketch, "doc_id long, tag long, n_shingles long, node long, bands array<long>, samples int, sketch array<long>")


def deliver_sets(uses: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """``key, node, shingles``: the full set of each node, once for each ``key`` under which ``uses`` names it."""
    wanted = materialize(uses.groupBy("node").agg(F.collect_set("key").alias("keys")).join(nodes.select("node", "doc_id"), "node"))

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.iloc[start:start + 100]
                sets = [shingler(text) for text in part["text"]]
                # rows may repeat an id with another text
                own = [len(s) > 0 and node_of(s) == node for s, node in zip(sets, part["node"])]
                yield part.loc[own, ["keys", "node"]].assign(shingles=[s.view(np.int64) for s, o in zip(sets, own) if o])

    return (lookup_join(docs.select("doc_id", "text"), wanted, ["doc_id"], row_limit=LOOKUP_ROWS, salts=1).select("keys", "node", "text")
            .mapInPandas(shingle, "keys array<long>, node long, shingles array<long>")
            .select(F.explode("keys").alias("key"), "node", "shingles"))


NUMPY = SimpleNamespace(log=np.log, exp=np.exp, sqrt=np.sqrt, greatest=np.maximum, least=np.minimum, lit=float)


def may_be_similar(a, b, ones, percent: int, by=F):
    """Whether sizes and sketches of two nodes allow their similarity to reach the threshold.

    ``a`` and ``b`` give a node's ``n_shingles`` and ``samples`` by name, and
    ``ones`` is the number of ones in the XOR of their sketches: columns, or
    arrays if ``by`` is ``NUMPY``.  At the threshold ``t`` the
    union holds ``(|A| + |B|) / (1 + t)`` shingles, which fill a known number of
    ranges; ``t`` of these must have equal samples, less what chance explains:
    which shingles are the samples, how many ranges are filled, and bits that
    meet in the sketch.  The margin is Bernstein's, as a small union has few
    shingles that meet in a range and their number is far from normal.
    """
    t, zero, sizes = percent / 100, by.lit(0.0), a("n_shingles") + b("n_shingles")
    differing = -SKETCH_BITS / 2 * by.log(by.greatest(by.lit(1e-9), 1 - 2 * ones / SKETCH_BITS))
    union = sizes / (1 + t)
    filled = RANGES * (1 - by.exp(-union / RANGES))
    filled_variance = (RANGES - filled) * (1 - (1 + union / RANGES) * (1 - filled / RANGES))
    variance = (t * (1 - t) / filled * by.greatest(zero, 1 - filled / union)
                + t * t * by.greatest(zero, filled_variance) / (filled * filled) + 1e-4)
    equal = (a("samples") + b("samples") - differing) / 2
    return ((100 * by.least(a("n_shingles"), b("n_shingles")) >= percent * by.greatest(a("n_shingles"), b("n_shingles")))
            & (equal / filled >= t - SIGMAS * by.sqrt(variance) - SIGMAS ** 2 / 6 / filled - 1 / union))


def differing_bits(a: Column, b: Column) -> Column:
    """Number of ones in the XOR of two sketches."""
    return sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64))


def are_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two full sets reach the threshold."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group`` of every node of the links ``a, b``; the group is its smallest node.

    Every node takes the smallest group around it and then that group's own
    group, until nothing changes.  Each step is checkpointed.
    """
    ends = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = materialize(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("group")))
    while True:
        around = (ends.join(groups, ends["b"] == groups["node"]).groupBy(F.col("a").alias("near"))
                  .agg(F.min("group").alias("lower")))
        hooked = (groups.join(around, groups["node"] == around["near"])
                  .select("node", F.least("group", "lower").alias("next"), F.col("group").alias("old")))
        parents = groups.select(F.col("node").alias("next"), F.col("group").alias("top"))
        moved = materialize(hooked.join(parents, "next").select("node", F.least("next", "top").alias("group"), "old"))
        groups = moved.drop("old")
        if moved.where(F.col("group") != F.col("old")).isEmpty():
            return groups


def _rank(node: Column | str, turn: int = 0) -> Column:
    """Sorts nodes at random, alike in every bucket."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), (F.col(node) if isinstance(node, str) else node).alias("node"))


def similar_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets reach the threshold.

    The sets of all ``b`` go to their ``a``.  If these are many, they are dealt out over several copies of its set.
    """
    places = pairs.groupBy("a").agg(F.ceil(F.count("*") / HUB_PAIRS).alias("places"))
    # keys are even, and the set that the others are compared with comes under the odd number after
    key = F.xxhash64("a", F.pmod(F.xxhash64("b"), "places")).bitwiseAND(F.lit(-2))
    dealt = materialize(lookup_join(pairs, materialize(places), ["a"], row_limit=LOOKUP_ROWS, salts=16).select("a", "b", key.alias("key")))
    uses = dealt.select(F.col("b").alias("node"), "key").unionAll(dealt.select(F.col("a").alias("node"), F.col("key") + 1).distinct())
    sets = deliver_sets(uses, nodes, docs, shingle_words).withColumn("odd", F.col("key").bitwiseAND(F.lit(1))).withColumn("key", F.col("key") - F.col("odd"))
    odd_first = Window.partitionBy("key").orderBy(F.desc("odd")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return materialize(sets.withColumn("hub", F.first(F.struct("node", "shingles")).over(odd_first))
                       .where((F.col("odd") == 0) & are_similar(F.col("hub.shingles"), F.col("shingles"), percent))
                       .select(F.col("hub.node").alias("a"), F.col("node").alias("b")))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose nodes aren't in one group."""
    for side in ("a", "b"):
        pairs = lookup_join(pairs, groups.select(F.col("node").alias(side), F.col("group").alias(f"group_{side}")), [side], "left", row_limit=LOOKUP_ROWS, salts=16)
    return pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def link_groups(docs: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, group`` of all nodes that a link joins to another one."""
    beside = Window.partitionBy("bucket").orderBy("node")
    members = materialize(
        sketches.dropDuplicates(["node"]).select(F.explode("bands").alias("bucket"), "node")
        .withColumn("other", F.coalesce(F.lag("node").over(beside), F.lead("node").over(beside))).where("other IS NOT NULL").drop("other"))
    nodes = materialize(sketches.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "samples", "sketch")]))

    centres = members.groupBy("bucket").agg(F.array_distinct(F.array(*[F.min(_rank("node", t))["node"] for t in range(CENTRES)])).alias("centres"))
    placed = materialize(members.join(centres, "bucket"))
    ends = [_rank("centre"), _rank("node")]
    stars = (placed.select("node", F.explode("centres").alias("centre")).where("centre != node")
             .select(F.least(*ends)["node"].alias("a"), F.greatest(*ends)["node"].alias("b")).distinct())
    sides = {x: nodes.select(F.struct("n_shingles", "samples", "sketch").alias(x + x), F.col("node").alias(x)) for x in ("a", "b")}
    near = materialize(stars.join(sides["a"], "a").join(
        sides["b"], (stars["b"] == sides["b"]["b"]) & may_be_similar(
            lambda c: F.col("aa")[c], lambda c: F.col("bb")[c], differing_bits(F.col("aa")["sketch"], F.col("bb")["sketch"]), percent))
        .select("a", stars["b"]))
    first = materialize(near.groupBy("b").agg(F.min(_rank("a"))["node"].alias("a")).select("a", "b"))
    links = similar_pairs(first, nodes, docs, shingle_words, percent)
    groups = connected_groups(links)
    rest = materialize(_apart(near.join(first, ["a", "b"], "left_anti"), groups))
    if not rest.isEmpty():
        links = links.unionAll(similar_pairs(rest, nodes, docs, shingle_words, percent))
        groups = connected_groups(links)

    # pairs of nodes that were no centres, and whose groups aren't joined yet
    others = (placed.where(~F.array_contains("centres", F.col("node"))).drop("centres").join(groups, "node", "left")
              .select("bucket", "node", F.coalesce("group", "node").alias("group")).join(nodes.select("node", "n_shingles"), "node"))
    open_ = (others.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"),
                                          F.sum("n_shingles").alias("shingles")).where("low != high")
             .select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK_NODES, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    left = materialize(others.drop("n_shingles").join(open_, "bucket"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (left.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "group", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "bucket")
             .select(F.xxhash64("bucket", "i", "j").alias("key"), "node", "group", "block", (F.col("i") != F.col("j")).alias("two")))
    found = materialize(dealt.join(nodes.select("node", "n_shingles", "samples", "sketch"), "node").groupBy("key").applyInPandas(
        lambda g: candidates(g, percent), "key long, node long, group long, block int, two boolean, other long"))
    more = similar_pairs(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")).distinct(),
                         nodes, docs, shingle_words, percent)
    many = found.where("other IS NULL").drop("other")
    if not many.isEmpty():
        more = more.unionAll(materialize(many.groupBy("key").cogroup(deliver_sets(many, nodes, docs, shingle_words).groupBy("key")).applyInPandas(
            lambda g, sets: links_between_groups(g.merge(sets.drop_duplicates("node"), on="node"), percent), "a long, b long").distinct()))
    return groups if more.isEmpty() else connected_groups(links.unionAll(more))


def _compared(members: pd.DataFrame) -> np.ndarray:
    """Which members are to be compared: those of different groups and, if there are two blocks, of different blocks."""
    group, block = members["group"].to_numpy(), members["block"].to_numpy()
    pairs = group[:, None] != group[None]
    return pairs & (block[:, None] != block[None]) if members["two"].iloc[0] else pairs


def candidates(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs ``node, other`` whose sizes and sketches allow a link, or all nodes of such pairs if the pairs are many.

    ``members`` has ``key, node, group, block, two, n_shingles, samples, sketch``.
    """
    bits = np.unpackbits(np.stack(members["sketch"].to_list()).astype(np.int64).view(np.uint8), axis=1).astype(np.float32)
    count = bits.sum(axis=1)
    ones = count[:, None] + count[None] - 2 * (bits @ bits.T)
    own = {c: members[c].to_numpy(dtype=float) for c in ("n_shingles", "samples")}
    may = may_be_similar(lambda c: own[c][:, None], lambda c: own[c][None], ones, percent, NUMPY) & _compared(members)
    a, b = np.nonzero(np.triu(may, 1))
    many = len(a) > PAIRS_PER_NODE * len(members)
    out = members.iloc[np.flatnonzero(may.any(axis=1)) if many else a][["key", "node", "group", "block", "two"]]
    if many:
        return out.assign(other=pd.array([None] * len(out), dtype="Int64"))
    node, other = out["node"].to_numpy(), members["node"].to_numpy()[b]
    return out.assign(node=np.minimum(node, other), other=np.maximum(node, other))


def links_between_groups(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``a, b`` between members of different groups, from products of their 0-1 shingle vectors.

    ``members`` has ``node, group, block, two, shingles``; if it holds two blocks, pairs within one are
    left to another call.  Shingles that only one member has can't be shared and are left out.
    """
    size = members["shingles"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(size)), size)
    _, shingle, count = np.unique(np.concatenate(members["shingles"].to_list()), return_inverse=True, return_counts=True)
    common = count[shingle] > 1
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[shingle[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(size), len(size)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(size), 4096), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        shared += has @ has.T
    node = members["node"].to_numpy()
    linked = 100 * shared.astype(np.int64) >= percent * (size[:, None] + size[None] - shared.astype(np.int64))
    a, b = np.nonzero(np.triu(linked & _compared(members), 1))
    return pd.DataFrame({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})


def group_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, tag, n_shingles, component_id, kept`` of every row of ``docs``; ``tag`` is a hash of its text.

    ``component_id`` is the smallest id in the row's group, and the row with
    that id is kept.  Rows without words, or without an id, are linked with
    nothing and kept.  Rows that repeat an id and a text are copies like
    others, and all of the kept id's rows stay.
    """
    sketches = materialize(sketch_documents(docs, shingle_words))
    linked = sketches.where(F.col("node").isNotNull() & F.col("doc_id").isNotNull())
    groups = link_groups(docs, linked, shingle_words, percent)
    members = materialize(lookup_join(sketches.select("doc_id", "tag", "n_shingles", "node"), groups, ["node"], "left", row_limit=LOOKUP_ROWS, salts=16)
                          .select("doc_id", "tag", "n_shingles", F.coalesce("group", "node").alias("group")))
    heads = materialize(members.where(F.col("group").isNotNull()).groupBy("group")
                        .agg(F.min("doc_id").alias("head"), F.count("doc_id").alias("n")).where("n > 1").drop("n"))
    own = (F.col("group").isNull() | F.col("doc_id").isNull())
    found = lookup_join(members, heads, ["group"], "left", row_limit=LOOKUP_ROWS, salts=16).withColumn(
        "component_id", F.when(own, F.col("doc_id")).otherwise(F.coalesce("head", "doc_id")))
    return found.select("doc_id", "tag", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies; all columns stay."""
    gone = materialize(group_near_copies(docs, shingle_words, percent).where(~F.col("kept"))
                       .select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).distinct().withColumn("_gone", F.lit(True)))
    marked = lookup_join(docs.withColumn("_id", F.col("doc_id")).withColumn("_tag", F.xxhash64("text")), gone,
                         ["_id", "_tag"], "left", row_limit=LOOKUP_ROWS, salts=1)
    return marked.where(F.col("_gone").isNull()).select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of each row of ``documents``, by shingles of two words."""
    groups = group_near_copies(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
