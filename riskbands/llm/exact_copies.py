"""Find exact copies of texts with compressed tries that own them.

Only texts that share their length and a 64-bit hash with another row can
have a copy, so all others are left where they are.  The rest go into radix
tries byte by byte: an edge holds a run of bytes, and the node where a text
ends holds the id that stays and the number of copies.

* Each task first inserts the texts that it reads and sends on every distinct
  one once, so thousands of copies leave a task as one row.  A trie that grows
  beyond ``TRIE_BYTES`` sends off its largest subtree and goes on.
* Length and hash then decide which partition owns a text.  Rows arrive in the
  order of length and hash, each of which is a subtree of its own that leaves
  memory as soon as the next begins.

Texts are compared in full: equal hashes alone never make two rows copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbands.operators.materialize import lookup_join, materialize
from riskbands.tables import read_table

TRIE_BYTES = 64 << 20
KEY = ["n_bytes", "hash"]


class Node:
    """The end of an edge: its bytes, the edges that go on, and what is known of the text that ends here."""

    __slots__ = ("run", "next", "known")

    def __init__(self, run: bytes):
        self.run, self.next, self.known = run, {}, None


def shared_start(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Distinct texts with an id and a number of copies each; ``better`` picks the id that stays of two."""

    def __init__(self, better: Callable[[int, int], int]):
        self.better, self.root, self.sizes, self.size = better, Node(b""), {}, 0

    def insert(self, text: bytes, id: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            below = node.next.get(text[at])
            if below is None:
                below = node.next[text[at]] = Node(text[at:])
                self.sizes[text[0]] = self.sizes.get(text[0], 0) + len(below.run)
                self.size += len(below.run)
            elif not text.startswith(below.run, at):
                upper = node.next[text[at]] = Node(below.run[:shared_start(below.run, text[at:at + len(below.run)])])
                below.run = below.run[len(upper.run):]
                upper.next[below.run[0]] = below
                below = upper
            node, at = below, at + len(below.run)
        if node.known is None:
            node.known = id, copies
        else:
            ids = [i for i in (node.known[0], id) if i is not None]
            node.known = self.better(*ids) if len(ids) == 2 else next(iter(ids), None), node.known[1] + copies

    def take_largest(self) -> list[tuple[bytes, int | None, int]]:
        """Remove and return the texts of the largest subtree."""
        first = max(self.sizes, key=self.sizes.get)
        self.size -= self.sizes.pop(first)
        return self._below(self.root.next.pop(first))

    def take_all(self) -> list[tuple[bytes, int | None, int]]:
        """Remove and return all texts."""
        root, self.root, self.sizes, self.size = self.root, Node(b""), {}, 0
        return self._below(root)

    @staticmethod
    def _below(top: Node) -> list[tuple[bytes, int | None, int]]:
        found, open_ = [], [(b"", top)]
        while open_:
            start, node = open_.pop()
            text = start + node.run
            if node.known is not None:
                found.append((text, *node.known))
            open_ += [(text, below) for below in node.next.values()]
        return found


def _combine(better: Callable[[int, int], int], limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: each distinct text of a task once, or once per time that its subtree was sent off."""
    def rows(texts: list[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(texts), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*texts[start:start + 1000]), (pa.binary(), pa.int64(), pa.int64()))],
                ["text", "id", "copies"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(better)
        for batch in batches:
            for id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                trie.insert(text.as_py(), id)
                if trie.size > limit:
                    yield from rows(trie.take_largest())
        yield from rows(trie.take_all())
    return combine


def _own(better: Callable[[int, int], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: ``n_bytes, hash, digest, keep_id, group_size`` of each text, from rows in the order of length and hash."""
    def owners(key: tuple[int, int], texts: list[tuple[bytes, int | None, int]]) -> list[tuple]:
        return [(*key, hashlib.sha256(text).hexdigest() if len(texts) > 1 else None, id, copies) for text, id, copies in texts]

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, current = Trie(better), None
        for batch in batches:
            done = []
            for *key, text, id, copies in zip(*(batch[c].to_pylist() for c in (*KEY, "text", "id", "copies"))):
                if current is not None and key != current:
                    done += owners(current, trie.take_all())
                current = key
                trie.insert(text, id, copies)
            yield _owner_batch(done)
        if current is not None:
            yield _owner_batch(owners(current, trie.take_all()))
    return own


def _owner_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip((*KEY, "digest", "keep_id", "group_size"), row)) for row in rows],
        pa.schema([("n_bytes", pa.int32()), ("hash", pa.int64()), ("digest", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())]))


def find_copies(docs: DataFrame, keep: str = "smallest", hash: Callable[[Column], Column] = F.xxhash64,
                trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs``.

    Rows whose texts have the same bytes form a group, of which the row with
    the ``keep`` (``smallest`` or ``largest``) id stays.  A null text counts
    as empty.  Rows without an id count in their group, but stay only if no
    row of it has one.  Rows that repeat the id that stays can't be told from it and stay too.
    """
    better = {"smallest": min, "largest": max}[keep]
    body = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", body.alias("text")).select(
        "doc_id", "text", F.octet_length("text").alias("n_bytes"), hash(F.col("text")).alias("hash"))
    rows = materialize(texts.select("doc_id", *KEY, F.sha2("text", 256).alias("text_sha256")))
    shared = materialize(rows.groupBy(*KEY).agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    distinct = lookup_join(texts, shared, KEY).select("doc_id", "text").mapInArrow(
        _combine(better, trie_bytes), "text binary, id long, copies long")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owned = (distinct.select(F.octet_length("text").alias("n_bytes"), hash(F.col("text")).alias("hash"), "text", "id", "copies")
             .repartition(partitions, *KEY).sortWithinPartitions(*KEY)
             .mapInArrow(_own(better), "n_bytes int, hash long, digest string, keep_id long, group_size long"))
    found = lookup_join(rows, materialize(owned), KEY, "left").where(
        F.col("digest").isNull() | (F.col("digest") == F.col("text_sha256")))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def document_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row that stays of each group of equal texts in ``documents``: the one with the largest id."""
    return find_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep="largest")
