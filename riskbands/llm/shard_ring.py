"""Spread documents over shards with a consistent-hash ring of bounded loads.

Every shard stands on the ring at ``nodes`` places.  A document's text gives
its place on the ring, so equal texts lie together, and it belongs to the
next node clockwise.  Each shard has room for its even share of the rows and
no more; documents that find their shard full go on clockwise to the next
one with room.  Shard sizes therefore differ by one row at most, while
most documents stay where the plain ring puts them, also when a shard is
added.

Only counts per arc between two nodes are needed to settle who overflows to
where, so this part works on a table of ``shards * nodes`` rows, whatever
the number of documents.  Ranks within an arc come from counts per part of
the arc: parts are cut by text and, so that a text with very many copies is
no single part, by document id.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.operators.materialize import materialize
from riskbands.tables import read_table

CELLS = 1 << 16  # places on the ring
TEXT_PARTS = 64  # of a cell, by text
ID_PARTS = 256  # of a text part, by id


def ring_nodes(shards: int, nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every node in ring order; a cell claimed twice goes to the lower shard."""
    places: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            places.setdefault(zlib.crc32(f"{shard}/{node}".encode()) * 2654435761 % (1 << 32) % CELLS, shard)
    return sorted(places.items())


def settle_ring(counts: list[int], owners: list[int], rooms: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(arc, start, end, shard, slot)`` that put the rows of every arc into shards with room.

    Rows ``start`` to ``end`` (excluded) of an arc go to ``shard`` from
    ``slot`` on.  Shards first take rows of their own arcs; what is left over
    moves on clockwise.
    """
    used, pieces, over = [0] * len(rooms), [], []
    for arc, (n, shard) in enumerate(zip(counts, owners)):
        fits = min(n, rooms[shard] - used[shard])
        if fits:
            pieces.append((arc, 0, fits, shard, used[shard]))
            used[shard] += fits
        if n > fits:
            over.append((arc, fits, n))
    for arc, start, end in over:
        at = arc
        while start < end:
            at = (at + 1) % len(owners)
            shard = owners[at]
            fits = min(end - start, rooms[shard] - used[shard])
            if fits:
                pieces.append((arc, start, start + fits, shard, used[shard]))
                used[shard] += fits
                start += fits
            elif at == arc:  # no node of a shard with room is left on the ring: take any such shard
                shard = next(s for s, room in enumerate(rooms) if used[s] < room)
                fits = min(end - start, rooms[shard] - used[shard])
                pieces.append((arc, start, start + fits, shard, used[shard]))
                used[shard] += fits
                start += fits
    return pieces


def assign_shards(docs: DataFrame, shards: int = 40, nodes: int = 64) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``size`` is the
    text's length in UTF-8 plus 16 bytes.  Null texts count as empty but lie
    apart from them on the ring.  Equal rows are told apart by their order only, so it doesn't matter
    which of them gets which place.
    """
    spark = docs.sparkSession
    ring = ring_nodes(shards, nodes)
    starts = [cell for cell, _ in ring]
    arcs = [(cell, bisect.bisect_left(starts, cell) % len(ring)) for cell in range(CELLS)]
    of_cell = F.broadcast(spark.createDataFrame(arcs, "cell int, arc int"))  # CELLS rows

    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    place = F.xxhash64(F.lit("ring"), "text")
    placed = docs.select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), place.alias("place"),
        F.xxhash64(F.lit("id"), "doc_id").alias("spread"))
    parted = materialize(
        placed.withColumn("cell", F.shiftrightunsigned("place", 48).cast("int"))
        .withColumn("part", F.struct(
            "cell", F.pmod(F.shiftright("place", 20), F.lit(TEXT_PARTS)).alias("text"),
            F.pmod("spread", F.lit(ID_PARTS)).alias("id")))
        .join(of_cell, "cell").drop("cell"))

    parts = parted.groupBy("arc", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {r["arc"]: r["n"] for r in offsets.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    total = sum(counts.values())
    rooms = [total // shards + (s < total % shards) for s in range(shards)]
    pieces = settle_ring([counts.get(a, 0) for a in range(len(ring))], [s for _, s in ring], rooms)
    placement = F.broadcast(spark.createDataFrame(  # two rows per arc, about
        pieces or [(-1, 0, 0, 0, 0)], "arc int, start long, end long, shard int, first long"))

    within = Window.partitionBy("arc", "part").orderBy("place", "spread", "doc_id", "size", "text_crc32")
    ranked = (parted.withColumn("row", F.row_number().over(within) - 1)
              .join(offsets.drop("n"), ["arc", "part"]).withColumn("row", F.col("row") + F.col("before")))
    return (ranked.join(placement, (ranked["arc"] == placement["arc"]) & (F.col("row") >= F.col("start"))
                        & (F.col("row") < F.col("end")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("row") - F.col("start")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each row of ``documents`` over 40 shards whose row counts differ by one at most."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
