"""Mine phrases whose words stand together more often than their parts explain.

Texts are cut into pieces at punctuation and line ends, and pieces into words.
A phrase of two to five words that occurs often enough is scored by its weakest
cut: how many times as often it occurs as its two parts would meet by chance.
Phrases that only ever occur inside a longer one are left out.

Words and word sequences are counted over all texts, per language.  Frequent
words get numbers, and sequences of them are counted in quotient filters (see
``phrase_counts``), the longer ones only where both sequences one word shorter
are frequent.  What tells these apart is a bitmap of limited size, which may
let some others pass but never holds back a frequent one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.llm.numbering import number_rows
from riskbands.llm.phrase_counts import filter_parts, limb_widths, marks, merge_parts, permute, recover
from riskbands.operators.materialize import lookup_join, materialize
from riskbands.session import new_work_dir
from riskbands.tables import read_table

BREAK = b"\xff"  # in no UTF-8 text
LOWER_AND_CUT = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
COUNTED_BYTES = 64 << 20  # of text, before a task sends on its word counts
FILTER_ENTRIES = 2_000_000  # sequences in a task's filter before it is sent on
PART_ENTRIES = 2_000_000  # sequences that share a quotient, about
BITMAP_BITS = 1 << 28  # at most
VOCABULARY_BYTES = 64 << 20  # of frequent words that are sent to every task


def split_words(text: str | None) -> list[bytes]:
    """Words in order, A to Z in lower case, with ``BREAK`` between pieces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER_AND_CUT).replace(BREAK, b" " + BREAK + b" ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` of every word of ``docs`` (``lang, text``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        size = 0

        def found() -> Iterator[pd.DataFrame]:
            for lang, words in counts.items():
                words.pop(BREAK, None)
                yield pd.DataFrame({"lang": lang, "word": [w.decode("utf-8", "surrogatepass") for w in words], "n": list(words.values())})
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts.setdefault(lang, Counter()).update(split_words(text))
                size += len(text or "")
                if size > COUNTED_BYTES:
                    yield from found()
                    size = 0
        yield from found()

    return docs.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def number_texts(docs: DataFrame, words: DataFrame, vocabulary_bytes: int = VOCABULARY_BYTES) -> DataFrame:
    """``ids``: the texts of ``docs`` as numbers of ``words`` (``lang, word, id``), many texts a row.

    0 stands for words without a number and for ends of pieces and texts.
    The words are sent to all tasks if they are few; beyond ``vocabulary_bytes``
    every text gets the numbers of its own words by a join.
    """
    size = words.agg(F.sum(F.octet_length("word") + 8)).first()[0] or 0
    if size <= vocabulary_bytes:
        known: dict[str, dict[bytes, int]] = {}
        for row in words.toLocalIterator():
            known.setdefault(row["lang"], {})[row["word"].encode("utf-8", "surrogatepass")] = row["id"]
        sent = docs.sparkSession.sparkContext.broadcast(known)

        def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield from _rows_of_numbers((text, sent.value.get(lang, {})) for lang, text in zip(batch["lang"], batch["text"]))

        return docs.mapInPandas(number, "ids array<int>")

    def own_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(row, lang, word.decode("utf-8", "surrogatepass")) for row, lang, text in zip(batch["row"], batch["lang"], batch["text"])
                                for word in set(split_words(text)) - {BREAK}], columns=["row", "lang", "word"], dtype=object)

    def number_own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _rows_of_numbers((text, {} if own is None else {w["word"].encode("utf-8", "surrogatepass"): w["id"] for w in own})
                                        for text, own in zip(batch["text"], batch["own"]))

    texts = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
    found = lookup_join(texts.mapInPandas(own_words, "row long, lang string, word string"), words, ["lang", "word"])
    own = found.groupBy("row").agg(F.collect_list(F.struct("word", "id")).alias("own"))  # a text's own words
    return texts.join(own, "row", "left").select("text", "own").mapInPandas(number_own, "ids array<int>")


def _rows_of_numbers(texts: Iterator[tuple[str | None, dict[bytes, int]]], row_size: int = 250_000) -> Iterator[pd.DataFrame]:
    ids: list[int] = []
    for text, known in texts:
        ids += [known.get(w, 0) for w in split_words(text)]
        ids.append(0)
        if len(ids) >= row_size:
            yield pd.DataFrame({"ids": [np.array(ids, dtype=np.int32)]})
            ids = []
    if ids:
        yield pd.DataFrame({"ids": [np.array(ids, dtype=np.int32)]})


def _places(ids: np.ndarray, size: int) -> list[np.ndarray]:
    """The numbers at each place of the sequences of ``size`` words that start at each position."""
    return [ids[i:len(ids) - size + 1 + i] for i in range(size)]


def _passes(bitmap: np.ndarray, mark: np.ndarray) -> np.ndarray:
    at = mark % (64 * len(bitmap))
    return (bitmap[at >> 6] >> (at & 63)) & 1 == 1


def frequent_bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the column ``mark``: 16 bits a phrase, up to ``BITMAP_BITS``."""
    words = max(1, min(BITMAP_BITS, 16 * phrases.count()) // 64)
    at = F.pmod("mark", F.lit(64 * words))
    bits = phrases.groupBy(F.floor(at / 64).cast("long").alias("i")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))).alias("bits")).toPandas()
    bitmap = np.zeros(words, dtype=np.int64)
    bitmap[bits["i"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64)
    return bitmap


def count_phrases(texts: DataFrame, size: int, bits: int, n_words: int, min_count: int, shorter: DataFrame | None) -> DataFrame:
    """``ids, a, mark`` of each sequence of ``size`` numbers found ``min_count`` times or more.

    ``texts`` are rows of numbers below ``2 ** bits``, ``n_words`` in all, and
    ``shorter`` holds the frequent sequences of one word less, if known.
    """
    widths = limb_widths(size, bits)
    quotient_bits = min(widths[0] - 1, max(0, (n_words // PART_ENTRIES).bit_length()))
    sent = None if shorter is None else texts.sparkSession.sparkContext.broadcast(frequent_bitmap(shorter))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[list[np.ndarray]] = []

        def parts() -> pd.DataFrame:
            limbs = permute([np.concatenate(p).astype(np.uint64) for p in zip(*held)], bits)
            held.clear()
            return pd.DataFrame(filter_parts(limbs, widths, quotient_bits), columns=["quotient", "entries", "body"])

        for batch in batches:
            for ids in batch["ids"]:
                if len(ids) < size:
                    continue
                places = _places(ids, size)
                whole = np.logical_and.reduce([p != 0 for p in places])
                if sent is not None:
                    frequent = _passes(sent.value, marks(_places(ids.astype(np.uint64), size - 1)))
                    whole &= frequent[:-1] & frequent[1:]
                held.append([p[whole] for p in places])
                if sum(len(h[0]) for h in held) > FILTER_ENTRIES:
                    yield parts()
        if held:
            yield parts()

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        limbs, counts = merge_parts(int(part["quotient"].iloc[0]), zip(part["entries"], part["body"]), widths, quotient_bits)
        often = counts >= min_count
        numbers = recover([x[often] for x in limbs], size, bits)
        return pd.DataFrame({"ids": pd.Series(list(np.stack(numbers, axis=1).astype(np.int64)), dtype=object), "a": counts[often], "mark": marks(numbers)})

    filters = texts.mapInPandas(fill, "quotient long, entries int, body binary")
    return filters.groupBy("quotient").applyInPandas(merge, "ids array<long>, a long, mark long")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``ids, a, l, r, n, score`` of each phrase that stands on its own.

    ``phrases`` (``ids, a``) holds frequent sequences of every length, single
    words included; ``totals`` has ``id, n``, the words counted in the
    language of each word.  A score is ``floor(1000 * a * n / (l * r))`` at
    the cut with the lowest, the first of equals.
    """
    size = F.size("ids")
    several = phrases.where(size > 1)
    inner = (several.where(size > 2).select("a", "ids", F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
             .select("a", "ids", "k", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)).alias("at"))
             .groupBy(F.slice("ids", F.col("at"), F.col("k")).alias("ids")).agg(F.max("a").alias("longer")))
    own = several.join(inner, "ids", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer")
    cuts = (lookup_join(own.withColumn("id", F.get("ids", F.lit(0))), totals, ["id"], salts=16)
            .select("ids", "a", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("ids", "a", "n", "cut", F.slice("ids", F.lit(1), F.col("cut")).alias("first"),
                    F.slice("ids", F.col("cut") + 1, size - F.col("cut")).alias("rest")))
    cuts = lookup_join(cuts, phrases.select(F.col("ids").alias("first"), F.col("a").alias("l")), ["first"], salts=16)
    cuts = lookup_join(cuts, phrases.select(F.col("ids").alias("rest"), F.col("a").alias("r")), ["rest"], salts=16)
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "anlr"}
    score = F.call_function("div", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), exact["l"] * exact["r"])
    return (cuts.groupBy("ids").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
            .select("ids", "a", "low.l", "low.r", "n", "low.score"))


def mine_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000,
                 vocabulary_bytes: int = VOCABULARY_BYTES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its parts
    at the weakest cut do, and ``n`` the number of words in the language.  Null
    languages count as ``und``, null texts as empty.  Equal scores are ordered
    by ``a``, then by phrase.  Repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = materialize(count_words(docs))
    totals = materialize(counted.groupBy("lang").agg(F.sum("n").alias("n")))
    words = materialize(number_rows(counted.where(F.col("n") >= min_count).withColumn("all", F.lit(0)), "all", ["lang", "word"])
                        .select("lang", "word", "n", (F.col("pos") + 1).alias("id")))
    bits = max(8, words.count().bit_length())
    if bits > 31:
        raise ValueError("more than 2 billion frequent words; raise min_count")
    folder = new_work_dir(docs.sparkSession, "phrases")
    number_texts(docs, words.select("lang", "word", "id"), vocabulary_bytes).write.parquet(folder)
    texts = docs.sparkSession.read.schema("ids array<int>").parquet(folder)

    n_words = totals.agg(F.sum("n")).first()[0] or 0
    phrases, shorter = words.select(F.array("id").alias("ids"), F.col("n").alias("a")), None
    for size in range(2, max_words + 1):
        shorter = materialize(count_phrases(texts, size, bits, n_words, min_count, shorter))
        phrases = phrases.unionAll(shorter.select("ids", "a"))
    of_word = materialize(lookup_join(words.select("id", "lang", "word"), totals, ["lang"], salts=16))
    scored = materialize(score_phrases(phrases, of_word.select("id", "n")))

    by_lang = Window.partitionBy("lang")
    tagged = lookup_join(scored.withColumn("id", F.get("ids", F.lit(0))), of_word.select("id", "lang"), ["id"], salts=16)
    best = (tagged.withColumn("place", F.rank().over(by_lang.orderBy(F.desc("score"), F.desc("a")))).where(F.col("place") <= top)
            .select("lang", "ids", "a", "l", "r", "n", "score"))
    spelled = (lookup_join(best.select("*", F.posexplode("ids").alias("i", "id")), of_word.select("id", "word"), ["id"], salts=16)
               .groupBy("lang", "ids", "a", "l", "r", "n", "score")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    order = by_lang.orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
