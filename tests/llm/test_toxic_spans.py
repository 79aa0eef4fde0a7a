"""The chain's marginals against all label sequences, and accuracy on made-up texts."""

import itertools
import random

import numpy as np

from riskbands.llm.toxic_spans import TOKEN, chain_marginals, fit_toxicity, score_toxicity


def test_marginals_sum_over_all_sequences():
    rng = np.random.default_rng(0)
    moves = rng.normal(size=(2, 2))
    evidence = [rng.normal(size=n) for n in (5, 0, 1, 7)]
    for e, got in zip(evidence, chain_marginals(evidence, moves)):
        weights = {y: np.exp(sum(e[i] for i, v in enumerate(y) if v) + sum(moves[a, b] for a, b in zip(y, y[1:])))
                   for y in itertools.product((0, 1), repeat=len(e))}
        expected = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(len(e))]
        assert np.allclose(got, expected)


def made_up(rng, toxic):
    words = [rng.choice("abcdefghij") + rng.choice("klmnop") * 2 for _ in range(rng.randint(20, 60))]
    if toxic:  # invented stand-ins for insults
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["Zonk!", "frump", "BLARGH***"]))
    return " ".join(words)


def test_finds_toxic_words_in_new_texts(spark, documents):
    rng = random.Random(4)
    labels = [i % 4 == 0 for i in range(400)]
    model = fit_toxicity([made_up(rng, y) for y in labels], labels)
    texts = [made_up(rng, y) for y in labels]
    rows = {r.doc_id: r for r in score_toxicity(documents([*enumerate(texts), (900, None), (901, "")]), model).collect()}
    assert np.mean([(rows[i].score >= 0.7) == y for i, y in enumerate(labels)]) > 0.97
    assert 0 <= rows[900].score == rows[901].score < 0.5 and rows[900].spans == []
    found = {w for i, t in enumerate(texts) for s in rows[i].spans for w in TOKEN.findall(t[s.start:s.end])}
    assert {"Zonk!", "frump", "BLARGH***"} <= found


def test_labels_of_one_class_or_none():
    for texts, labels in (([], []), (["a b"] * 4, [0] * 4), (["a b"] * 4, [1] * 4)):
        model = fit_toxicity(texts, labels)
        assert np.isfinite(model.document).all()
