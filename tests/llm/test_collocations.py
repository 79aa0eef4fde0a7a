import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbands.llm import collocations
from riskbands.llm.collocations import document_phrases, mine_phrases
from riskbands.llm.phrase_counts import permute, recover

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, top):
    counts, n, out = {}, Counter(), []
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if a >= min_count and len(p) > 1}
        inner = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= c[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, rest, n[lang], -score)
                for i, (score, a, p, left, rest) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_texts(seed):
    pick = random.Random(seed)
    words = ["New", "york", "city", "the", "of", "the", "a", "ünï", "x y", "york"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", ". ", "\n", ",", "  "]) for _ in range(pick.randrange(120))) for _ in range(60)]
    rows = [(t, pick.choice(["en", "de", None, "und"])) for t in texts]
    return rows + [(None, "en"), ("", "de"), (" .\n,", None), ("york " * 20_000, "en"), ("word" * 50_000, "en")] + rows[:5]


@pytest.mark.parametrize("known_to_all", [True, False])
def test_phrases_equal_brute_force(spark, monkeypatch, known_to_all):
    """Also with filters that are sent on early, in many parts, and with words numbered by a join."""
    rows = made_up_texts(1)
    if not known_to_all:
        monkeypatch.setattr(collocations, "FILTER_ENTRIES", 1000)
        monkeypatch.setattr(collocations, "PART_ENTRIES", 1000)
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("id", F.lit(1)).withColumn("n", F.lit("x")).withColumn("row", F.lit(2))
    got = mine_phrases(docs, min_count=5, top=40, vocabulary_bytes=10_000 if known_to_all else 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, 40)


def test_phrases_of_a_folder(spark, documents_folder):
    rows = [(i, "in spite of that, he ran to the end of the road", "en", "s", 0) for i in range(120)]
    rows += [(i, "of the end", "en", "s", 0) for i in range(120, 219)]
    got = document_phrases(spark, documents_folder(rows))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected([(r[1], r[2]) for r in rows], 100, 2000)


def test_no_texts(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("size", [2, 3, 4, 5])
@pytest.mark.parametrize("bits", [8, 13, 32])
def test_permutation_can_be_undone(size, bits):
    numbers = [np.random.default_rng(i).integers(0, 1 << bits, 2000, dtype=np.uint64) for i in range(size)]
    limbs = permute(numbers, bits)
    assert all(np.array_equal(a, b) for a, b in zip(recover(limbs, size, bits), numbers))
    assert not np.array_equal(limbs[0], permute([numbers[0], *numbers[1:-1], numbers[-1] ^ np.uint64(1)], bits)[0])
