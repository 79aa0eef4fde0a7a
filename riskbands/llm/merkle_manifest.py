"""A Merkle manifest of a table of documents, with a proof for every row.

Each document is a leaf, the SHA-256 of its fields.  Per language the leaves
stand in order of their ids, and every ``FAN_OUT`` neighbours become one node
of the next level until one is left; the languages' roots are joined likewise
to the root of the manifest.  Whoever knows the root can check any document
against it, given the siblings on its way up.

Only every third level is stored.  A stored node covers an aligned subtree of
``SPAN`` stored nodes further down.  To extract proofs, each subtree grows its
two missing levels again from what is stored below it, hands every node its
siblings, and drops them.  So the manifest stays close to the size of its
leaves, and a proof costs one subtree per stored level.  Texts never leave the
task that reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbands.llm.numbering import number_rows
from riskbands.llm.text import lower_ascii
from riskbands.operators.materialize import materialize
from riskbands.session import new_work_dir
from riskbands.tables import read_table

FAN_OUT = 8
STORED_EVERY = 3  # levels
SPAN = FAN_OUT ** STORED_EVERY
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def leaf_hash(fields: list[Column]) -> Column:
    """SHA-256 of the fields in order: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def hash_documents(docs: DataFrame, received: Column) -> DataFrame:
    """``tree, doc_id, leaf, found``: each document's leaf, and the leaf with ``received`` as its text.

    ``tree`` names the document's language; it isn't null and sorts like ``lang`` with nulls first.
    """
    fields = [F.col(c) for c in FIELDS]
    return docs.select(F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"), "doc_id",
                       leaf_hash(fields).alias("leaf"), leaf_hash([*fields[:-1], received]).alias("found"))


def _grown(blocks: DataFrame) -> DataFrame:
    """Add ``level1`` and up to subtrees given as ``level0``, each from the one before it.

    A tree of ``group_size`` nodes stops growing where one node is left, so
    small trees repeat their top.
    """
    for level in range(1, STORED_EVERY + 1):
        below = F.col(f"level{level - 1}")
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN_OUT).cast("int")),
                           lambda i: sha256(F.array_join(F.slice(below, i * FAN_OUT + 1, FAN_OUT), "")))
        blocks = blocks.withColumn(f"level{level}", F.when(F.col("group_size") > FAN_OUT ** (level - 1), runs).otherwise(below))
    return blocks


def _subtrees(nodes: DataFrame) -> DataFrame:
    """``tree, block, group_size, nodes`` and the grown levels of each aligned subtree of stored nodes.

    ``nodes`` has ``tree, pos, group_size, leaf`` and may carry other columns.
    """
    carried = [c for c in nodes.columns if c not in ("tree", "pos", "group_size")]
    gathered = (nodes.groupBy("tree", F.floor(F.col("pos") / SPAN).alias("block"))
                .agg(F.first("group_size").alias("group_size"),
                     F.sort_array(F.collect_list(F.struct("pos", *carried))).alias("nodes")))  # SPAN nodes at most
    return _grown(gathered.withColumn("level0", F.transform("nodes", lambda x: x["leaf"])))


def _store(nodes: DataFrame, path: str) -> DataFrame:
    nodes.write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def write_tree(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Store the trees over ``leaves`` below ``folder``: the stored levels from the leaves up, and ``tree, leaf`` of each root.

    ``leaves`` has ``tree``, ``doc_id`` and ``leaf``; other columns stay with the leaves.
    """
    levels = [_store(number_rows(leaves, "tree", ["doc_id", "leaf"]), f"{folder}/level=0")]
    roots = None
    while True:
        tops = _subtrees(levels[-1].select("tree", "pos", "group_size", "leaf")).select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("group_size") / SPAN).alias("group_size"),
            F.get(f"level{STORED_EVERY}", F.lit(0)).alias("leaf"))
        level = _store(tops, f"{folder}/level={STORED_EVERY * len(levels)}")
        done = level.where("group_size = 1").select("tree", "leaf")
        roots = done if roots is None else roots.unionAll(done)
        level = level.where("group_size > 1")
        if level.isEmpty():
            return levels, roots
        levels.append(level)


def _with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Each of ``nodes`` with its ``path``: the siblings before and after it on every level up to the root.

    ``above`` has ``tree, block, path, top`` of the nodes that the subtrees grow into; ``top`` is handed on.
    """
    def own(i: Column) -> Column:
        steps = []
        for level in range(STORED_EVERY):
            at = F.floor(i / FAN_OUT ** level).cast("int")
            hashes, turn = F.col(f"level{level}"), at % FAN_OUT
            steps.append(F.when(F.col("group_size") > FAN_OUT ** level, F.struct(
                F.array_join(F.slice(hashes, at - turn + 1, turn), "").alias("before"),
                F.array_join(F.slice(hashes, at + 2, FAN_OUT - 1 - turn), "").alias("after"))))
        return F.filter(F.array(*steps), lambda s: s.isNotNull())

    grown = _subtrees(nodes).join(above, ["tree", "block"])
    paired = F.transform("nodes", lambda x, i: F.struct(x.alias("node"), F.concat(own(i), F.col("path")).alias("path")))
    return grown.select("tree", "top", F.inline(paired)).select("tree", "node.*", "path", "top")


def prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf of the stored ``levels`` with its ``path``; ``roots`` has ``tree, path, top`` of each tree's root."""
    tops = [level.where((F.col("pos") == 0) & (F.col("group_size") <= SPAN)).select("tree", F.col("pos").alias("block"))
            .join(roots, "tree") for level in levels]
    paths = tops[-1]
    for level, ending in zip(reversed(levels[1:]), reversed(tops[:-1])):
        known = _with_paths(level, paths).select("tree", F.col("pos").alias("block"), "path", "top")
        paths = known.unionByName(ending)
    return _with_paths(levels[0], paths)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: sha256(F.concat(step["before"], node, step["after"])))


def audit_documents(docs: DataFrame, received: Column, folder: str) -> DataFrame:
    """Write a manifest of ``docs`` to the new folder ``folder`` and check each document as received against its root.

    ``received`` is the text that arrived.  Rows that repeat an id are leaves
    of their own, ordered by their hashes; nulls are leaves like other values.
    An empty table has no root and no rows.

    Columns: doc_id, leaf, subroot, root, proof (the siblings up to the root,
    joined), folded_root, verified.
    """
    levels, subroots = write_tree(hash_documents(docs, received), f"{folder}/documents")
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("doc_id"), "leaf")
    above, tops = write_tree(trees, f"{folder}/languages")
    start = tops.select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("leaf").alias("top"))
    roots = prove(above, start).select(
        F.col("doc_id").alias("tree"), "path", F.struct(F.col("leaf").alias("subroot"), F.col("top").alias("root")).alias("top"))
    known = prove(levels, materialize(roots)).select("doc_id", "leaf", "found", "path", "top.*")
    folded = fold(F.col("found"), F.col("path"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return (known.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of ``documents``, checked against a copy in which every third text has lost its capitals."""
    hit = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 0
    received = F.when(hit, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    audited = audit_documents(read_table(spark, tables_dir, "documents"), received, new_work_dir(spark, "manifest"))
    return audited.select("doc_id", "leaf", "subroot", "root", sha256(F.col("proof")).alias("proof_sha256"), "folded_root", "verified")
