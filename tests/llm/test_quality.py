"""Quality rules and neighbour votes on made-up texts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbands.llm.quality_neighbours import fit_neighbours, score_quality
from riskbands.llm.quality_rules import COUNTS, RULES, binomial_tail, choose_cutoffs, judge_documents, measure_texts


def made_up(rng, good):
    words = [rng.choice("abcdefgh") * 2 + rng.choice("mnopqrst") + str(rng.randint(0, 30)) for _ in range(rng.randint(30, 80))]
    return " ".join(words if good else [w + rng.choice(["###", "%%%"]) for w in words])


@pytest.mark.parametrize("k, n, rate", [(0, 1, 0.5), (3, 40, 0.05), (0, 200, 0.02), (30, 1000, 0.05), (40, 40, 0.3), (4000, 100000, 0.05)])
def test_binomial_tail_is_exact(spark, k, n, rate):
    got = spark.range(1).select(binomial_tail(F.lit(k), F.lit(n), rate)).first()[0]
    terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(rate) + (n - i) * math.log1p(-rate) for i in range(k + 1)]
    assert math.isclose(got, math.fsum(map(math.exp, terms)), rel_tol=1e-6)


def test_repeated_passages_are_counted_once(spark, documents):
    passage = " ".join("abcdefghij")
    texts = {1: f"{passage} x y {passage} z", 2: "a " * 12, 3: passage, 4: None, 5: "", 6: "one\ntwo\none\n\n\none"}
    got = {r.doc_id: (r.n_words, r.n_repeat_words, r.n_dup_lines) for r in measure_texts(documents([*texts.items()])).collect()}
    assert got == {1: (23, 20, 0), 2: (12, 12, 0), 3: (10, 0, 0), 4: (0, 0, 0), 5: (0, 0, 0), 6: (4, 0, 2)}


def test_rules_reject_junk_and_spare_good_documents(spark, documents):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 5 > 0)) for i in range(1000)] + [(2000, None), (2001, "too short")]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(600)] + [(601, None)], "doc_id long, quality int")
    for keep_text in (False, True):
        kept = {r.doc_id: r.kept for r in judge_documents(documents(rows), labels, keep_text).collect()}
        assert all(kept[i] == (i % 5 > 0) for i in range(1000)) and not kept[2000] and not kept[2001]
    # without labels only the fixed rules reject
    kept = [r.kept for r in judge_documents(documents(rows), labels.where("doc_id < 0")).collect()]
    assert kept.count(False) == 2


def test_all_rules_together_spare_good_documents(spark):
    parts = [part for part, _ in RULES.values()]
    rows = []
    for i in range(12000):  # each rule would reject 3% of the good documents, and others than the next rule
        high = parts if i % 2 else [p for n, p in enumerate(parts) if i // 2 % 100 in range(3 * n, 3 * n + 3)]
        rows.append((i, "en", i % 2 == 0, *[50 if c in high else 0 if c in parts else 100 for c in COUNTS]))
    labelled = spark.createDataFrame(rows, "doc_id long, stratum string, good boolean, " + ", ".join(f"{c} long" for c in COUNTS))
    cutoffs = choose_cutoffs(labelled).first().asDict()
    used = [part for rule, (part, _) in RULES.items() if cutoffs[f"max_{rule}"] is not None]
    lost = sum(good and any(dict(zip(COUNTS, counts))[p] for p in used) for _, _, good, *counts in rows)
    assert used and lost <= 0.05 * 6000


def test_neighbours_vote_on_new_texts(spark, documents):
    rng = random.Random(2)
    labels = [int(i % 5 > 0) for i in range(300)]
    model = fit_neighbours([made_up(rng, y) for y in labels], labels)
    rows = score_quality(documents([(i, made_up(rng, y)) for i, y in enumerate(labels)] + [(900, None), (901, "")]), model).collect()
    score = {r.doc_id: r.score for r in rows}
    assert np.mean([(score[i] >= 0.3) == y for i, y in enumerate(labels)]) > 0.97
    assert score[900] == score[901] and 0 <= score[900] <= 1
    assert list(fit_neighbours([], []).score(["a"])) == [0.5]
