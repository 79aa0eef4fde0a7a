"""Quality rules whose cutoffs keep a proven limit on rejected good documents.

A document is measured by four shares that are high in junk: symbols among
its characters, capitals among its characters, repeated lines, and words in
repeated passages.  A rule rejects documents whose share is above a cutoff,
and every stratum (language) has its own cutoffs.  They come from labelled
documents: the bad ones and a quarter of the good ones choose for each rule
the cutoff that separates them best.  An exact binomial test on the other good
documents then shows that all rules together reject at most
``max_false_rejection`` of the good ones; where it doesn't, the rules that
gain least are dropped until it does.
The tests of all strata together err with probability ``risk`` at most
(Bonferroni).  Fewer rules reject fewer documents, and their order is set
before the test, so choosing how many stay needs no further correction.

Everything is DataFrame expressions.  Labelled documents are counted per
stratum, rule and thousandth of the share, so the tables that the cutoffs
are chosen from have a fixed size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbands.llm.text import BLANKS, lines, words
from riskbands.operators.materialize import fits_broadcast, lookup_join, materialize
from riskbands.tables import read_table

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PASSAGE_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
STEPS = 1000  # cutoffs are thousandths of a share
GUIDES = 4  # one in so many good labelled documents helps to choose cutoffs; the others test them

COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_text_lines", "n_repeat_words"]
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_text_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}


def _pairs(hashes: str, gap: int) -> Column:
    """Hash of each element with the one ``gap`` places on."""
    return F.zip_with(hashes, F.slice(hashes, gap + 1, F.greatest(F.size(hashes), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def _count_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts in ``COUNTS`` to each document; null and empty texts count 0 everywhere.

    ``n_repeat_words`` counts the words inside eight-word passages that the
    text holds twice or more, the first one included.  Passages are compared
    by hashes built up from pairs, fours and eights, and only texts with an
    equal pair of hashes have theirs sorted to find the places.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    with_words = (
        docs.withColumn("_words", F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))
        .withColumn("_lines", F.filter(lines(F.col(text)), lambda x: F.length(F.translate(x, BLANKS, "")) > 0))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", (F.length(body) - _count_of(body, BLANKS)).cast("long"))
        .withColumn("n_symbols", _count_of(body, SYMBOLS).cast("long"))
        .withColumn("n_capitals", _count_of(body, CAPITALS).cast("long"))
        .withColumn("n_text_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    windows = (
        with_words.withColumn("_two", _pairs("_words", 1)).withColumn("_four", _pairs("_two", 2))
        .withColumn("_eight", _pairs("_four", 4))
        .withColumn("_at", F.slice("_eight", 1, F.greatest(F.size("_eight") - (PASSAGE_WORDS - 1), F.lit(0))))
        .withColumn("_sorted", F.when(
            F.size(F.array_distinct("_at")) < F.size("_at"),
            F.sort_array(F.transform("_at", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))))
    equal = F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_sorted")), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    starts = windows.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(equal))))
    steps = F.zip_with("_starts", F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1))),
                       lambda a, b: F.least(F.lit(PASSAGE_WORDS), F.coalesce(b - a, F.lit(PASSAGE_WORDS))))
    repeated = F.aggregate(steps, F.lit(0), lambda total, x: total + x)
    return (starts.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_two", "_four", "_eight", "_at", "_sorted", "_starts"))


def base_failed() -> Column:
    """Too short, or too much of it in repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _step(rule: str) -> Column:
    """The share that a rule looks at, in thousandths rounded up; 0 where it has no base."""
    part, whole = RULES[rule]
    return F.coalesce(F.ceil(F.try_divide(STEPS * F.col(part), F.col(whole))), F.lit(0)).cast("int")


def log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series ten places up, where it is exact to about 1e-14."""
    x = n.cast("double") + 11
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    for i in range(1, 11):
        series = series - F.log(n.cast("double") + i)
    return series


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of probability ``rate``.

    Terms are added from ``k`` downwards; 20 standard deviations of them
    leave out nothing that a double could show.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                + k * math.log(rate) + (n - k) * math.log1p(-rate))
    count = F.least(k, F.ceil(20 * F.sqrt(n * rate)) + 100).cast("int")
    first = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * (k - i + 1) / (n - k + i) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    terms = F.when(count > 0, F.sequence(F.lit(1), F.greatest(count, F.lit(1)))).otherwise(
        F.array().cast("array<int>"))
    return F.least(F.lit(1.0), top * F.aggregate(terms, first, add, lambda acc: acc["total"]))


def choose_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, risk: float = 0.05,
                   good_per_bad: float = 5.0) -> DataFrame:
    """One row per stratum with a cutoff per rule, in thousandths; null where none is proven.

    ``labelled`` has ``doc_id``, ``stratum``, ``good`` (boolean) and the
    ``COUNTS``.  The cutoffs of a stratum must reject so few good documents
    that a true rate of all its rules together above ``max_false_rejection``
    is refuted.  Each rule's cutoff is, of those that may pass by what the
    choosing documents show, the one with most bad rejections, a wrongly
    rejected good one weighing as ``good_per_bad`` bad ones; ties go to the
    higher cutoff.  A stratum with too few labels for any proof gets no
    cutoffs and loses no documents.
    """
    tests = F.col("good") & (F.pmod(F.xxhash64("doc_id"), F.lit(GUIDES)) > 0)
    steps = materialize(labelled.select("stratum", "good", tests.alias("tests"), *[_step(r).alias(r) for r in RULES]))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("step")) for r in RULES])
    counted = (steps.select("stratum", "good", "tests", F.explode(rules).alias("r"))
               .groupBy("stratum", "r.rule", "r.step")
               .agg(F.count_if(F.col("good") & ~F.col("tests")).alias("good"), F.count_if(~F.col("good")).alias("bad"),
                    F.count_if("tests").alias("tests")))
    higher = (Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("stratum", "rule")
    above = materialize(counted.withColumn("n_tests", F.sum("tests").over(whole))
                        .withColumn("good_above", F.coalesce(F.sum("good").over(higher), F.lit(0)))
                        .withColumn("bad_above", F.coalesce(F.sum("bad").over(higher), F.lit(0))))
    level = risk / max(1, above.select("stratum").distinct().count())
    gain = F.col("bad_above") - good_per_bad * GUIDES * F.col("good_above")
    expected = F.least((GUIDES - 1) * F.col("good_above"), F.col("n_tests"))
    best = (above.where((gain > 0) & (F.col("n_tests") > 0))
            .where(binomial_tail(expected, F.col("n_tests"), max_false_rejection) <= level)
            .groupBy("stratum", "rule").agg(F.max(F.struct(gain.alias("gain"), "step")).alias("best"))
            .withColumn("place", F.row_number().over(Window.partitionBy("stratum").orderBy(F.desc("best.gain"), "rule"))))
    chosen = materialize(best.groupBy("stratum").agg(
        *[F.max(F.when(F.col("rule") == r, F.col(c))).alias(f"{name}_{r}")
          for r in RULES for name, c in (("max", "best.step"), ("place", "place"))]))

    # a good document is lost as soon as the first rule that rejects it is in use
    first = F.least(*[F.when(F.col(r) > F.col(f"max_{r}"), F.col(f"place_{r}")) for r in RULES])
    places = range(1, len(RULES) + 1)
    lost = (lookup_join(steps.where("tests"), chosen, ["stratum"]).withColumn("first", first).groupBy("stratum")
            .agg(F.count("*").alias("n"), *[F.count_if(F.col("first") <= i).alias(f"lost_{i}") for i in places]))
    proven = materialize(lost).select("stratum", F.greatest(*[
        F.when(binomial_tail(F.col(f"lost_{i}"), F.col("n"), max_false_rejection) <= level, i) for i in places]).alias("proven"))
    return chosen.join(proven, "stratum").select(
        "stratum", *[F.when(F.col(f"place_{r}") <= F.col("proven"), F.col(f"max_{r}")).alias(f"max_{r}") for r in RULES])


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to measured documents."""
    ready = measured.withColumn("_stratum", F.coalesce(F.col(stratum), F.lit("")))
    joined = lookup_join(ready, materialize(cutoffs.withColumnRenamed("stratum", "_stratum")), ["_stratum"], "left")
    failed = F.array_compact(F.array(F.when(base_failed(), F.lit("base")),
                                     *[F.when(_step(r) > F.col(f"max_{r}"), F.lit(r)) for r in RULES]))
    return (joined.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed)
            .withColumn("kept", F.size("failed_rules") == 0)  # one condition over both sides keeps filters above the join
            .drop("_stratum", *[f"max_{r}" for r in RULES]))


def quality_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, good``; null labels are left out, and of several labels of one document the lowest counts."""
    return labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))


def labelled_measures(measured: DataFrame, known: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measured documents that pass the fixed rules and have a quality label, for ``choose_cutoffs``."""
    ready = measured.where(~base_failed()).select("doc_id", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), *COUNTS)
    return ready.join(known, "doc_id")


def judge_documents(docs: DataFrame, labels: DataFrame, keep_text: bool = False,
                    stratum: str = "lang", **limits: float) -> DataFrame:
    """Every document with its counts, failed rules and ``kept``.

    Texts may be null or empty (rejected: no words), and rows and ids may
    repeat (each row is judged by itself).  With ``keep_text`` all columns
    stay, but for those named like a result, which replaces them; else only
    ``doc_id``, the stratum and the results are returned.

    With ``keep_text`` texts are neither stored nor shuffled.  The cutoffs
    need the labelled ones only, so labels that are few enough to broadcast
    pick these before anything is measured.
    """
    known = materialize(quality_labels(labels))
    texts = docs.select("doc_id", stratum, "text")
    if keep_text and fits_broadcast(known):
        texts = texts.join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")
    narrow = materialize(measure_texts(texts).drop("text"))
    cutoffs = choose_cutoffs(labelled_measures(narrow, known, stratum), **limits)
    return apply_cutoffs(measure_texts(docs) if keep_text else narrow, cutoffs, stratum)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on each row of ``documents``, with cutoffs learned from ``labels``."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")
