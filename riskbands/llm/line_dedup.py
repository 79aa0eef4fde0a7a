"""Drop lines that many documents share, keeping each in one document.

Lines are compared by key: the line without white space at its ends, in
lower case (A to Z).  A key of at least ``min_chars`` characters that stands
in at least ``min_docs`` documents is shared; its lines stay only in the
largest document id that holds it.

Only hashes of keys travel.  They are range-partitioned by hash and sorted
by document and position within it, and one pass over that order streams
the first occurrence of each line in each document, from which the shared
lines and their last holders are counted.  Range bounds also run through a
slice number taken from the document id, so the occurrences of one very
common line spread over as many tasks as its share of the rows needs.  The
result is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.llm.text import BLANKS, lines, lower_ascii
from riskbands.operators.materialize import lookup_join, materialize
from riskbands.tables import read_table

SLICES = 1024
WORD_BITS = 64


def row_tag(text: Column) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(text)


def line_key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def line_occurrences(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``h1, h2, doc_id, tag, pos``: a 96-bit hash of each long enough line, and where it stands."""
    each = docs.select("doc_id", row_tag(F.col("text")).alias("tag"), F.posexplode(lines(F.col("text"))).alias("pos", "line"))
    keyed = each.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    return keyed.select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "doc_id", "tag", "pos")


def shared_lines(occurrences: DataFrame, min_docs: int = 3) -> DataFrame:
    """``h1, h2, holder`` of each line found in ``min_docs`` documents or more.

    ``holder`` is the largest id among them.  Ids count once however often
    they repeat; rows without an id are no document that could hold a line.
    """
    spark = occurrences.sparkSession
    sliced = (occurrences.where(F.col("doc_id").isNotNull())
              .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int"))
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "h1", "slice"))
    stream = Window.partitionBy("h1", "slice", "h2").orderBy("doc_id", "tag", "pos")
    first = F.coalesce(F.lag("doc_id").over(stream) != F.col("doc_id"), F.lit(True))
    return (sliced.withColumn("first", first).where("first").groupBy("h1", "h2")
            .agg(F.count("*").alias("docs"), F.max("doc_id").alias("holder"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id, tag, n_dropped, keep`` of each document that loses a line.

    ``keep`` is a bitmap with one bit per line, set if the line stays, in
    words of 64 lines.  Words of kept lines only are left out: each entry
    ``(skip, bits)`` gives the number of such words before it.  Documents
    that lose nothing, with null or empty texts among them, have no row.
    """
    occurrences = materialize(line_occurrences(docs, min_chars))
    lost = (lookup_join(occurrences, materialize(shared_lines(occurrences, min_docs)), ["h1", "h2"], salts=16)
            .where(F.coalesce(F.col("doc_id") != F.col("holder"), F.lit(True)))
            .select("doc_id", "tag", "pos").distinct())
    words = (lost.groupBy("doc_id", "tag", F.floor(F.col("pos") / WORD_BITS).cast("int").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % WORD_BITS)).alias("lost"),
                  F.count("*").alias("n")))
    by_doc = words.groupBy("doc_id", "tag").agg(
        F.sum("n").alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", "lost"))).alias("words"))
    shifted = F.concat(F.array(F.lit(-1)), F.transform("words", lambda w: w["word"]))
    return by_doc.select("doc_id", "tag", "n_dropped", F.zip_with(
        F.col("words"), F.slice(shifted, 1, F.size("words")),
        lambda w, before: F.struct((w["word"] - before - 1).alias("skip"), F.bitwise_not(w["lost"]).alias("bits"))).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap ``keep`` leaves, joined by line feeds; all of them for null."""
    bits = F.flatten(F.transform(keep, lambda w: F.concat(
        F.array_repeat(F.lit(-1).cast("long"), w["skip"]), F.array(w["bits"]))))
    flags = F.flatten(F.transform(bits, lambda b: F.transform(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda i: F.call_function("getbit", b, i) == 1)))
    marked = F.zip_with(lines(text), flags, lambda line, stays: F.struct(line.alias("line"), stays.alias("stays")))
    left = F.filter(marked, lambda x: x["line"].isNotNull() & F.coalesce(x["stays"], F.lit(True)))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.transform(left, lambda x: x["line"]), "\n"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and the column ``n_dropped``.

    Rows that repeat an id and a text lose the same lines.  Other columns
    pass through, whatever their names.
    """
    bitmaps = keep_bitmaps(docs.select("doc_id", "text"), min_chars, min_docs)
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "keep",
                           F.col("n_dropped").alias("_n")).withColumnRenamed("keep", "_keep")
    joined = docs.withColumn("_own", row_tag(F.col("text"))).join(
        marks, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_tag")), "left")
    return joined.select(*[F.col(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")],
                         F.when(F.col("_keep").isNull(), F.col("text")).otherwise(
                             kept_text(F.col("text"), F.col("_keep"))).alias("text"),
                         F.size(lines(F.col("text"))).cast("long").alias("n_lines"),
                         F.coalesce("_n", F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row of ``documents``: its lines, those dropped as shared, and a digest of the text left."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("kept_sha256"))
